"""Entry point for ``python -m martkit`` and ``spark-submit``."""

from martkit.cli import main

main()
