"""CLI entry point for ``python -m stagedoor`` and ``spark-submit``."""

from stagedoor.cli import main

main()
