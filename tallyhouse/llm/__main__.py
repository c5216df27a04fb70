"""Entry point for running the corpus jobs with ``python -m tallyhouse.llm``."""

from tallyhouse.llm.cli import main

if __name__ == "__main__":
    main()
