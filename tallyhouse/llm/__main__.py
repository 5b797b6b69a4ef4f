"""CLI entry point for the corpus reports: ``python -m tallyhouse.llm JOB DATA_DIR``."""

from tallyhouse.catalog import get_module_jobs
from tallyhouse.cli import main
from tallyhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
