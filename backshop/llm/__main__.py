"""Run a corpus job: `python -m backshop.llm JOB INPUT_DIR`."""

from backshop.cli import main

if __name__ == "__main__":
    main(areas=("llm",))
