"""CLI entry point for `python -m stampbook` and spark-submit."""

from stampbook.cli import main

if __name__ == "__main__":
    main()
