"""Script-aware word tokenization for the text classifiers."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    run_offsets,
)

# The main Unicode blocks of each script. Letters outside these ranges are classified as "Other".
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = (*SCRIPT_RANGES, "Other")

_MARK, _NO_LETTER = len(SCRIPTS), len(SCRIPTS) + 1


class Words:
    """A batch of texts split into words: runs of same-script letters and their combining marks.

    Each Han character is a separate word. ``starts`` and ``ends`` locate each word in
    ``characters``, and ``text_starts`` locates each text. ``offsets`` delimits the words of each
    text, and ``entries`` maps each word to its index in the batch vocabulary. Each vocabulary entry
    has a script and a slice of the lowercase ``letters``, delimited by ``letter_offsets``.
    """

    def __init__(self, texts: pa.Array):
        char_class_table, lowercase_table = _character_tables()
        joined_text = "\n" + "\n".join(texts.to_pylist())
        self.characters = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        self.text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1

        char_classes = char_class_table[self.characters]
        mark_indices = np.flatnonzero(char_classes == _MARK)
        base_indices = np.maximum.accumulate(
            np.where(char_classes[mark_indices - 1] == _MARK, 0, mark_indices - 1)
        )
        is_run_start = char_classes == SCRIPTS.index("Han")
        char_classes[mark_indices] = char_classes[base_indices]
        is_run_start[run_offsets(char_classes)[:-1]] = True
        run_bounds = np.append(np.flatnonzero(is_run_start), len(char_classes))
        is_word = char_classes[run_bounds[:-1]] != _NO_LETTER
        self.starts = run_bounds[:-1][is_word]
        self.ends = run_bounds[1:][is_word]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

        letters = lowercase_table[self.characters[char_classes != _NO_LETTER]]
        encoded_words = binary_array(
            letters, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.entries = encoded_words.indices.to_numpy()
        vocab_bytes, byte_offsets = flat_bytes(encoded_words.dictionary)
        self.letters = vocab_bytes.view(np.uint32)
        self.letter_offsets = byte_offsets // 4
        self.scripts = char_class_table[self.letters[self.letter_offsets[:-1]]]


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for class (script, `_MARK` or `_NO_LETTER`) and lowercase form."""
    code_points = range(sys.maxunicode + 1)
    categories = "".join(map(unicodedata.category, map(chr, code_points)))
    major_categories = np.frombuffer(categories[::2].encode(), "S1")
    char_class_table = np.full(len(code_points), SCRIPTS.index("Other"), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            char_class_table[first : last + 1] = script_id
    char_class_table[major_categories != b"L"] = _NO_LETTER
    char_class_table[major_categories == b"M"] = _MARK

    lowercase_table = np.arange(len(code_points), dtype=np.uint32)
    letters = np.flatnonzero(major_categories == b"L").tolist()
    lowercase_table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters
    ]
    return char_class_table, lowercase_table
