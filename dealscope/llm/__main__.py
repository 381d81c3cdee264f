"""Entry point for ``python -m dealscope.llm``."""

from dealscope.llm.cli import main

if __name__ == "__main__":
    main()
