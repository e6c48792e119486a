"""Command-line entry point for the corpus jobs: ``python -m spokehouse.llm --help``."""

from spokehouse.cli import main
from spokehouse.jobs import get_module_jobs
from spokehouse.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
