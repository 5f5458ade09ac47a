"""CLI entry point: ``python -m whatif`` or ``spark-submit whatif/__main__.py``."""

from whatif.cli import main

main()
