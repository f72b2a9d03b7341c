"""Entry point for the corpus operator CLI."""

from wardlight.llm.cli import main

if __name__ == "__main__":
    main()
