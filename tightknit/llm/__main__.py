"""Command-line entry point for corpus jobs: ``python -m tightknit.llm JOB DATA_DIR``."""

from tightknit.cli import discover_jobs, main
from tightknit.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
