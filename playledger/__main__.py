"""CLI entry point for ``python -m playledger``."""

from playledger.cli import main

main()
