"""CLI entry point for running the corpus jobs with ``python -m playledger.llm``."""

from playledger.llm.jobs import main

main()
