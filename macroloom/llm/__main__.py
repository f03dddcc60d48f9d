from macroloom.catalog import build_job_registry
from macroloom.cli import main
from macroloom.llm import jobs

if __name__ == "__main__":
    main(jobs=build_job_registry(jobs))
