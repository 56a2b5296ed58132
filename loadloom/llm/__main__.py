from loadloom.cli import main
from loadloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
