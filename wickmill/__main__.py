"""Entry point for ``python -m wickmill`` and ``spark-submit``."""

from wickmill.cli import main

main()
