"""Entry point for running the `tickwarden` CLI with `python -m tickwarden` or `spark-submit`."""

from tickwarden.cli import main

main()
