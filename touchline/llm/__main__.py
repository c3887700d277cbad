"""CLI entry point for corpus jobs: `python -m touchline.llm JOB DATA_DIR [options]`."""

from touchline.__main__ import main
from touchline.llm import queries

if __name__ == "__main__":
    main(areas=[queries])
