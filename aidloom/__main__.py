"""Entry point for ``python -m aidloom`` and ``spark-submit aidloom/__main__.py``."""

from aidloom.cli import main

main()
