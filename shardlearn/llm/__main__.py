"""Run a corpus job from the command line: ``python -m shardlearn.llm JOB DATA_DIR [NAME=VALUE ...]``."""

from shardlearn.__main__ import main
from shardlearn.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
