"""Entry point for running a corpus job with ``python -m vitrine.llm``."""

from vitrine.cli import main
from vitrine.llm import jobs
from vitrine.plans import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
