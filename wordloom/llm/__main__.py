"""Makes the commands available as ``python -m wordloom.llm`` and to ``spark-submit``."""

import sys

from wordloom.cli import main
from wordloom.llm.commands import PROGRAM

sys.exit(main(program=PROGRAM))
