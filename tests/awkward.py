"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed CSV lines and the SQL text in requests.
"""

import random
from datetime import date, datetime, time

from whatif.operators.csv_lines import EXPORT_FIELDS

BIG_ID = 5_000_000_000

GENDERS = ["M", "M", "M", "V", "V", "m", "M ", "", None]
BIRTH_DATES = [
    date(1990, 2, 28),
    date(1990, 3, 1),
    date(1996, 2, 29),
    date(1975, 1, 31),
    date(1975, 2, 1),
    date(2025, 3, 1),
    date(2025, 2, 28),
    date(2040, 2, 10),
    date(1900, 1, 1),
    date(1, 1, 1),
    None,
]
# Includes the NFC and NFD forms of one letter, and two characters that sort differently in UTF-16.
CLASSIFICATIONS = [
    "A",
    "A",
    "a",
    "",
    'x,"y"\\',
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f600",
    None,
]
SCORES = [1, 2, 2, 9, 10, 0, -1, None]
LABELS = ["Ja", "Ja", "Ja", "Nee", "Nee", "Nee", "ja", "Nee ", "", None]
TIMESTAMPS = [
    datetime(2023, 4, 2, 2, 30),
    datetime(2023, 9, 24, 2, 30),
    datetime(2024, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 2, 1),
]
BIRTH_DATE_STRINGS = [
    "1990-03-01",
    "1990-3-1",
    "1996-02-29",
    "0001-01-01",
    "1582-10-10",
    "1990-03-01 7:5:0",
    "1990-03-01 23:59:59",
    "1990-03-01 24:00:00",
    "1990-03-01 10:20:30.5",
    "1990-03-01T10:20:30",
    "1990-03-01\n",
    " 1990-03-01",
    "1900-02-29",
    "0000-01-01",
    "1990",
    "",
    None,
]

HEADER = ",".join(EXPORT_FIELDS)
VALID_LINE = "1,x,6,M,1990-03-01 00:00:00,1,10,100,A,1,100,3,y,1,Ja"


def make_csv_line(**overrides):
    """Return ``VALID_LINE`` with the given fields replaced by raw text."""
    return ",".join(
        (dict(zip(EXPORT_FIELDS, VALID_LINE.split(","))) | overrides).values()
    )


EDGE_CASE_LINES = [
    VALID_LINE,
    VALID_LINE,
    HEADER,
    "",
    "," * 14,
    VALID_LINE + ",",
    VALID_LINE[:20],
    VALID_LINE.replace(",", ";"),
    make_csv_line(classification='"a,""b"""', gender='""', option_id='"-0"'),
    make_csv_line(classification='"a\\"', relapsed="NULL"),
    make_csv_line(classification='"open'),
    make_csv_line(classification='a"b'),
    make_csv_line(classification='"a"b'),
    make_csv_line(classification='"' + 'x,""' * 5000 + '"'),
    make_csv_line(
        subject_id="9223372036854775807", score="-2147483648", theme_id="0" * 30 + "7"
    ),
    make_csv_line(subject_id="9223372036854775808"),
    make_csv_line(score="2147483648", goal_reached="True"),
    make_csv_line(theme_id="3.0"),
    make_csv_line(case_id="NULL"),
    make_csv_line(residence_id=" 10"),
    make_csv_line(residence_id="+10"),
    make_csv_line(residence_id="１"),
    *[
        make_csv_line(birth_date=text)
        for text in BIRTH_DATE_STRINGS
        if text and "\n" not in text
    ],
]

FILES = {
    "odd.csv": [HEADER, *EDGE_CASE_LINES],
    "clean.csv": [
        HEADER,
        VALID_LINE,
        make_csv_line(case_id=str(BIG_ID), goal_reached=""),
    ],
    "header only.csv": [HEADER],
    "bad header.csv": ['a,"b', "1,2"],
    "other.csv": [
        '"a,1",b,c,,e',
        "TRUE,1.5,2020-1-1,,1",
        "false,-3,2020-1-01 1:2:3.25,,true",
        "1",
    ],
}

SUBJECT_REFS = [
    "6",
    " 6 ",
    "006",
    "1",
    "1",
    "2",
    "3",
    "7",
    "999",
    "0" * 19,
    "9" * 18,
    "-6",
    "6.0",
]
SUBJECT_REFS += ["", " ", "6\t", "6\n", "６", "6 or 1=1", None]


def make_edge_case_tables():
    """Return rows by table name, with about a third skewed to subject 1 and to the first case."""
    rng = random.Random(11)
    pick = rng.choice

    def random_subject_id():
        return 1 if rng.random() < 0.33 else pick([None, 99, *range(2, 31)])

    def random_case_id():
        return (
            BIG_ID
            if rng.random() < 0.33
            else pick([None, 0, *range(BIG_ID + 1, BIG_ID + 45)])
        )

    def random_attributes():
        return pick([9, 10, 10, 2, 2, 2, 2, None]), pick(
            [1, 1, 1, 2, 3, 3, BIG_ID, None]
        )

    subjects = [(1, "O", date(1900, 1, 1), 0, 0), (6, "M", date(1990, 2, 14), 9, 1)]
    subjects += [
        (n, pick(GENDERS), pick(BIRTH_DATES), *random_attributes())
        for n in range(2, 36)
        if n != 6
    ]
    cases = [(BIG_ID, "A", 1), (BIG_ID + 1, "only in the register\t", 2)]
    cases += [
        (BIG_ID + n, pick(CLASSIFICATIONS), pick([1, 1, 2, 3, None]))
        for n in range(2, 42)
    ]
    links = [(6, BIG_ID), (6, BIG_ID), (6, BIG_ID + 1)] + [
        (random_subject_id(), random_case_id()) for _ in range(110)
    ]
    reports = [
        (
            n,
            *link,
            pick([*TIMESTAMPS, None]),
            pick(TIMESTAMPS),
            pick([0.0, -0.0, 3.0, -1.0, float("nan"), float("inf"), None]),
            pick([None, [], [" "], ["a", "b"], ["a", ""], ["a", None], [None, None]]),
            pick([None, "", " " * 15, "\U0001f600" * 14, "\U0001f600" * 15]),
        )
        for n, link in enumerate(links)
    ]
    case_scores = [(BIG_ID + 1, 2)] + [
        (random_case_id(), pick(SCORES)) for _ in range(120)
    ]
    scores = [
        (n, case_id, 1, score, pick(TIMESTAMPS))
        for n, (case_id, score) in enumerate(case_scores)
    ]

    def random_outcome():
        subject_id = random_subject_id()
        case_id = random_case_id()
        birth_date = pick(BIRTH_DATES)
        return (
            pick([1, 1, 2, 3, 9, 10, 77, None]),
            subject_id,
            pick(GENDERS),
            birth_date
            and datetime.combine(birth_date, pick([time(), time(23, 59, 59, 500000)])),
            *random_attributes(),
            case_id,
            pick(CLASSIFICATIONS),
            pick([1, 1, 1, 1, 2, 2, 3, None]),
            pick([case_id, case_id, random_case_id()]),
            pick(SCORES),
            pick([0, 0, 1, 1, 1, 1, 1, None]),
            pick(LABELS),
            pick(TIMESTAMPS[3:] if subject_id and subject_id > 24 else TIMESTAMPS),
        )

    history = [random_outcome() for _ in range(900)]
    history += history[:150] + [(88, 2, "X", *[None] * 10, TIMESTAMPS[0])]
    updates = [
        (n, pick([2, 3, 6, 7, 8, 9, 10, 11, 12, 99, 100]), rng.random() < 0.25)
        + (pick(GENDERS), text, *random_attributes(), pick(TIMESTAMPS[-3:]))
        for n, text in enumerate(BIRTH_DATE_STRINGS * 2)
    ]
    requests = [(n, text, pick(TIMESTAMPS)) for n, text in enumerate(SUBJECT_REFS)]
    lines = [
        (name, line_no, text, pick(TIMESTAMPS))
        for name, texts in FILES.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return {
        "subjects": subjects,
        "cases": cases,
        "reports": reports,
        "domain_scores": scores,
        "intervention_options": [
            (1, 0),
            (2, 0),
            (3, 1),
            (9, None),
            (10, 0),
            (BIG_ID, 0),
        ],
        "outcome_history": history,
        "history_lines": [*lines, ("no header.csv", 2, VALID_LINE, TIMESTAMPS[0])],
        "subject_updates": updates + updates[::3],
        "score_requests": requests + requests[::2],
        "cohort_members": [(n,) for n in (6, 6, 6, None, 2, 3, 4, 5, 7, 8, 99, 1234)],
    }
