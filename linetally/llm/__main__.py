"""Corpus CLI entry point for ``python -m linetally.llm`` and ``spark-submit``."""

from linetally.llm.cli import main

main()
