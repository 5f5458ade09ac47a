"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (SIGIR 2011). A node's
density is its characters per tag, penalized by its link ratio. The node whose children have the
largest density sum is the core content node. The minimum density on the path from that node to the
body is the threshold that any other part of the page must meet.

Inline formatting tags are not counted, so a bold paragraph scores the same as a plain one. Elements
marked up as boilerplate (``nav``, ``class="comments"``) are counted as links and excluded.
"""

import math
from collections.abc import Container
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whatif.llm.corpus import valid_utf8_text, read_table
from whatif.llm.page_tree import PROSE_TAGS, Node, parse_page
from whatif.llm.tasks import iter_chunks

# A subtree is substantial if it reaches this fraction of the page's largest density sum.
_MIN_SHARE_OF_BEST = 0.5

# Semantic HTML tags that mark a page's main content.
_MAIN_CONTENT_TAGS = ("article", "main")


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Compute characters per tag, scaled by a log factor that penalizes link-heavy nodes."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    link_weight = node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    log_base = math.log(link_weight + page_link_ratio * node.chars + math.e)
    text_to_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.links, 1)
    )
    return node.chars / n_tags * math.log(text_to_link_ratio) / math.log(log_base)


def _subtree_has_tag(nodes: list[Node], tags: Container[str]) -> list[bool]:
    """Return a flag per node indicating whether its subtree contains any of ``tags``."""
    has_tag = [node.tag in tags for node in nodes]
    for node in reversed(nodes[1:]):
        has_tag[node.parent.start] |= has_tag[node.start]
    return has_tag


def _propagate_boilerplate(nodes: list[Node], has_title: list[bool]) -> None:
    """Flag descendants of boilerplate, exempting page wrappers like ``class="with-sidebar"``."""
    cum_chars = [0, *accumulate(node.chars for node in nodes)]
    has_main_tag = _subtree_has_tag(nodes, _MAIN_CONTENT_TAGS)
    has_prose = _subtree_has_tag(nodes, ["p"])
    for i, node in enumerate(nodes[1:], start=1):
        if node.tag in _MAIN_CONTENT_TAGS and has_title[i]:
            node.is_furniture = False
        elif node.is_furniture and node.tag in (
            "div",
            "section",
            "form",
            *_MAIN_CONTENT_TAGS,
        ):
            has_most_text = 2 * (cum_chars[node.end] - cum_chars[i]) > cum_chars[-1]
            has_article = (
                has_title[i] and has_prose[i] or has_main_tag[i] and not node.is_comment
            )
            node.is_furniture = not (has_most_text and has_article)
        node.is_furniture |= node.parent.is_furniture


def _aggregate_subtree_counts(nodes: list[Node]) -> None:
    for node in reversed(nodes[1:]):
        if node.is_furniture:
            node.link_chars, node.links = node.chars, node.tags
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (node.tag is not None)
        parent.links += node.links


def _is_link_list(node: Node) -> bool:
    """Check whether a node is a link-heavy menu. Paragraphs and article cells never qualify."""
    is_container = (
        node.tag in ("ul", "ol", "div", "section")
        or node.tag == "td"
        and node.links > 2
    )
    return is_container and node.links > 1 and 3 * node.link_chars > 2 * node.chars


class _Page:
    """A parsed page that scores its DOM nodes by text density and selects the main content."""

    def __init__(self, html: str):
        self.nodes = nodes = parse_page(html)
        self.has_title = _subtree_has_tag(nodes, ["h1"])
        _propagate_boilerplate(nodes, self.has_title)
        _aggregate_subtree_counts(nodes)
        link_ratio = max(nodes[0].link_chars, 1) / max(nodes[0].chars, 1)
        self.density = [composite_density(node, link_ratio) for node in nodes]
        self.sums = [0.0] * len(nodes)
        # The largest density sum in the subtree of each node.
        self.best_sums = [0.0] * len(nodes)
        for node in reversed(nodes[1:]):
            node_idx = node.start
            parent_idx = node.parent.start
            self.sums[parent_idx] += self.density[node_idx]
            best_sum = max(self.sums[parent_idx], self.best_sums[node_idx])
            self.best_sums[parent_idx] = max(self.best_sums[parent_idx], best_sum)

    def _is_substantial(self, node: Node) -> bool:
        return self.best_sums[node.start] >= _MIN_SHARE_OF_BEST * self.best_sums[0]

    def _scope(self) -> Node:
        """Return the most likely article container, falling back to the body.

        A candidate needs two of three signals: a main-content tag, a title and a substantial
        density sum.
        """
        candidates = []
        for node in self.nodes:
            is_main_tag = node.tag in _MAIN_CONTENT_TAGS
            has_title = self.has_title[node.start]
            container = node.parent if node.tag == "h1" else node
            if (is_main_tag or node.tag == "h1") and not node.is_furniture:
                best_sum = self.best_sums[container.start]
                is_article = container.tag == "article"
                if (
                    best_sum
                    and is_main_tag + has_title + self._is_substantial(container) >= 2
                ):
                    candidates.append(
                        (is_main_tag, has_title, is_article, best_sum, container.start)
                    )
        return self.nodes[max(candidates)[-1] if candidates else 0]

    def _path_to_heart(self) -> list[Node]:
        """Return the path from the in-scope node with the largest density sum up to the body."""
        scope = self._scope()
        path = [self.nodes[self.sums.index(self.best_sums[scope.start], scope.start)]]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path

    def _continues(self, node: Node, sibling: Node, root: Node, region: Node) -> bool:
        """Check whether a dense node continues the article, given its ``sibling`` on the path."""
        matches_sibling = (node.tag, node.label) == (sibling.tag, sibling.label)
        is_title = node.tag in ("h1", "hgroup", "header") and self.has_title[node.start]
        is_missing_title = is_title and not self.has_title[sibling.start]
        if not region.start <= node.start < region.end:
            return sibling is region and (matches_sibling or is_missing_title)
        if is_title or node.tag in PROSE_TAGS or node.tag is None:
            in_container = root.parent.start > 0
            return is_missing_title or sibling is root and in_container
        if matches_sibling and (node.label or node.tag == "section"):
            return True
        root_has_title = self.has_title[root.start]
        return (
            not root_has_title and self._is_substantial(node) and node.tags > node.links
        )

    def blocks(self) -> list[str]:
        path = self._path_to_heart()
        threshold = min(self.density[node.start] for node in path)
        # Expand to the enclosing container: a long list, quote or section is only part of the text.
        region = next(
            (node for node in path if node.tag in _MAIN_CONTENT_TAGS), path[-1]
        )
        root = (
            region
            if region.tag == "article"
            else next(n for n in path if n.tag not in PROSE_TAGS)
        )
        child_on_path = {parent: child for child, parent in zip(path, path[1:])}

        blocks, i = [], 1
        while i < len(self.nodes):
            node = self.nodes[i]
            is_dense = self.density[i] >= threshold
            if node in child_on_path or node is path[0]:
                keep = True
            elif node.is_furniture or _is_link_list(node):
                keep = False
            elif node.parent in child_on_path and not root.start <= i < root.end:
                keep = is_dense and self._continues(
                    node, child_on_path[node.parent], root, region
                )
            else:
                keep = (
                    is_dense
                    or node.parent.start > 0
                    or node.tag is None
                    or node.tag in PROSE_TAGS
                )
            if keep and node.text:
                blocks.append(node.text)
            i = i + 1 if keep else node.end
        return blocks


def main_text(html: str) -> str:
    """Return a page's main text blocks in document order, separated by blank lines."""
    return "\n\n".join(_Page(html).blocks())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each row's ``html``.

    Whitespace within a block is collapsed to single spaces, and short article blocks are kept. The
    text is empty if the HTML is null, empty or all boilerplate. Pages are parsed in full regardless
    of length or nesting depth, and malformed markup is parsed on a best-effort basis.

    Rows are processed independently, including duplicates, and empty input yields no rows. Other
    columns pass through, but an existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        texts = (map(main_text, chunk.to_pylist()) for chunk in iter_chunks(html))
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in texts])

    return pages.withColumn("text", main_text_udf(valid_utf8_text("html")))


def extract_page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Return the main text of each row of ``pages`` and its length in code points."""
    texts = extract_main_text(read_table(spark, data, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
