"""Where public tokenizer vocabularies lie."""

from __future__ import annotations

import os


def piece_model(folder: str | None = None) -> str:
    """The 32k piece vocabulary in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
