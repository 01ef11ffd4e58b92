"""Run a corpus job from the command line: ``python -m clipyard.llm JOB FOLDER [options]``."""

from clipyard.catalog import discover_jobs
from clipyard.cli import main
from clipyard.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
