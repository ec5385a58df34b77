"""Token ids of whole texts, encoding every distinct word once.

Public tokenizers split a text before they merge characters into tokens, and
no token crosses white space of a following word. Encoding a text is
therefore the same as encoding its white-space-delimited words one by one, so
each worker keeps the words it has met and asks the library only for new ones.
"""

from __future__ import annotations

import os
import re

# Unicode white space as the tokenizers' patterns see it (they do not count
# U+001C to U+001F, which Python's own str.split() does).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the white space before it, or white space at the end of a text.
SPACED_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BARE_WORD = re.compile(f"[^{SPACE}]+")
ODD_SEPARATORS = re.compile("[\x1c-\x1f]")

# A plain word: its letters and the punctuation after them are tokenized apart,
# so each is worked out once for all the words made of them.
PLAIN_WORD = re.compile(r"(\s?)([A-Za-z]+)([!-/:-@\[-`{-~]*)", re.ASCII)

# Words kept per worker; the memory is released and refilled beyond it.
KEPT_WORDS = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordMemo(dict):
    """word -> encode(word), computed when a word is first looked up."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word):
        value = self[word] = self.encode(word)
        return value

    def trim(self) -> None:
        """Forget everything once more than KEPT_WORDS words are held."""
        if len(self) > KEPT_WORDS:
            self.clear()


def load_tokenizer(path: str):
    """The library's tokenizer, working on one thread inside a Spark task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)
