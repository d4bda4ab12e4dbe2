"""Load tokenizer vocabularies. They are read on the driver and shipped to executors with the tasks."""

import os
from base64 import b64decode
from pathlib import Path


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file into a token-to-rank map. Each line has a Base64 token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: str | Path) -> list[bytes]:
    """Read a WordPiece `vocab.txt`, converting to the rank file convention of a space before word-initial pieces."""
    pieces = Path(path).read_bytes().split()
    return [
        piece[2:] if piece.startswith(b"##") and len(piece) > 2 else b" " + piece
        for piece in pieces
    ]
