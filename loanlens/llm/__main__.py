"""The command line for the corpus jobs: ``python -m loanlens.llm list``."""

from loanlens.catalog import discover_jobs
from loanlens.cli import main
from loanlens.llm import queries

if __name__ == "__main__":
    main(catalog=discover_jobs([queries]))
