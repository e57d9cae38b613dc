"""Command-line entry point for the corpus jobs."""

from riskloom.cli import main

if __name__ == "__main__":
    main(packages=["riskloom.llm"])
