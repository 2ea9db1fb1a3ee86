"""Load vocabulary files for public tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file, resolving a relative path against ``$TOKENIZER_DIR`` if it is set.

    The content is serialized with the tasks, so executors do not need a local copy of the file.
    """
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_text(
        encoding="utf-8"
    )
