"""Entry point of `python -m pricetide.llm`."""

from pricetide.llm.cli import main

main()
