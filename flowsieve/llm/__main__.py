"""CLI entry point: ``python -m flowsieve.llm QUERY DATA_DIR [options]``."""

from flowsieve.cli import main
from flowsieve.jobs import jobs_in
from flowsieve.llm import queries

if __name__ == "__main__":
    main(jobs=jobs_in(queries))
