"""Entry point for `python -m barcast.llm`."""

from barcast.llm.cli import main

main()
