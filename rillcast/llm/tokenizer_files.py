"""Read the vocabulary files of public tokenizers."""

import os
from pathlib import Path


def read_tokenizer_file(path: str) -> bytes:
    """Read a local file on the driver. Relative paths are resolved against the TOKENIZER_DIR environment variable."""
    return (Path(os.environ.get("TOKENIZER_DIR", "")) / path).read_bytes()
