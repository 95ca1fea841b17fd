"""Command-line entry point for the corpus jobs: ``python -m linkloom.llm COMMAND``."""

from linkloom import cli
from linkloom.llm.jobs import COMMANDS

if __name__ == "__main__":
    raise SystemExit(cli.main(jobs=COMMANDS))
