"""`python -m arpent.llm JOB DATA_DIR`"""

from arpent.cli import main

if __name__ == "__main__":
    main(topics=["arpent.llm"])
