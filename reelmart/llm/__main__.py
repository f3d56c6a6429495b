"""``python -m reelmart.llm JOB CORPUS_DIR``"""

from reelmart.cli import main
from reelmart.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(jobs={name: getattr(jobs, name) for name in jobs.__all__}))
