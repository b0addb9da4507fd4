"""Fill-in-the-middle (FIM): move a text's middle span to the end so a causal model learns to infill.

Texts are split between units: words with their leading whitespace, and any trailing whitespace
(Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022). Unit
boundaries are stored in a learned rank index, used to count units and locate split points.
"""

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.llm import ragged
from rulebatch.llm.rank_index import RankIndex
from rulebatch.llm.tasks import map_texts
from rulebatch.llm.words import word_bounds

_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class FillInMiddleConfig:
    """Settings for the FIM transform.

    ``percent`` of the texts are rearranged, and ``suffix_first_percent`` of those use ``spm`` order.
    ``markers`` are the sentinel tokens for the prefix, suffix and middle. ``max_error`` bounds the
    rank index's prediction error in bytes and doesn't affect the result.
    """

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    max_error: int = 127

    def __post_init__(self):
        is_nested = any(a in b for a, b in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if is_nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(
                f"markers that can overlap cannot be found again: {self.markers}"
            )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Apply document-level FIM, returning ``doc_id``, unit count ``n``, ``form`` and ``output``.

        Form ``psm`` is prefix-suffix-middle and ``spm`` is suffix-prefix-middle, with each part
        preceded by its marker. ``plain`` is the unchanged text. ``prefix_chars`` and
        ``middle_chars`` count code points and are null for plain rows. The form and split points
        are derived from the seed and id, so task retries are deterministic. Equal split points
        produce an empty middle.

        A null text is treated as empty and stays plain, as do texts containing a marker and rows
        with a null id. Duplicate rows get the same result, other columns are dropped, and empty
        input returns no rows. There is no shuffle, and time and memory are linear in text length.
        """
        return map_texts(documents, self._transform_block, _SCHEMA)

    def restored(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from the output of ``transform``."""

        def extract_part(marker: str) -> Column:
            remainder = F.substring_index(output, marker, -1)
            return reduce(
                lambda text, delimiter: F.substring_index(text, delimiter, 1),
                self.markers,
                remainder,
            )

        prefix, suffix, middle = map(extract_part, self.markers)
        return F.when(form == "plain", output).otherwise(
            F.concat(prefix, middle, suffix)
        )

    def _transform_block(self, doc_ids: pa.Array, texts: pa.StringArray) -> list:
        data, text_offsets = ragged.from_strings(texts)
        index = RankIndex.fit(_find_unit_boundaries(data, text_offsets), self.max_error)
        text_ranks = index.rank(text_offsets)
        draws = self._draws(doc_ids)
        n_units = np.diff(text_ranks)
        split_points = index.select(
            text_ranks[:-1, None] + np.sort(draws[:, :2] % (n_units[:, None] + 1))
        )
        part_offsets = np.append(
            np.column_stack([text_offsets[:-1], split_points]), len(data)
        )
        parts = ragged.to_strings(data, part_offsets)
        prefix, middle, suffix = (
            parts.take(np.arange(i, len(parts), 3)) for i in range(3)
        )

        has_marker = np.any(
            [pc.match_substring(texts, marker) for marker in self.markers], axis=0
        )
        has_null_id = np.array(doc_ids.is_null())
        is_plain = (
            (n_units == 0)
            | has_marker
            | has_null_id
            | (draws[:, 2] % 100 >= self.percent)
        )
        suffix_first = draws[:, 3] % 100 < self.suffix_first_percent
        marked_prefix = (self.markers[0], prefix)
        marked_suffix = (self.markers[1], suffix)
        orderings = zip(marked_suffix + marked_prefix, marked_prefix + marked_suffix)
        context = (pc.if_else(suffix_first, spm, psm) for spm, psm in orderings)
        rearranged = pc.binary_join_element_wise(*context, self.markers[2], middle, "")
        return [
            doc_ids,
            n_units,
            np.select([is_plain, suffix_first], ["plain", "spm"], "psm"),
            *(
                pc.if_else(is_plain, None, pc.utf8_length(part))
                for part in (prefix, middle)
            ),
            pc.if_else(is_plain, texts, rearranged),
        ]

    def _draws(self, doc_ids: pa.Array) -> np.ndarray:
        """Return four pseudorandom 32-bit values per document: two for splits, two for the form."""
        digests = (
            sha256(f"{self.seed}:{i}".encode()).digest()[:16]
            for i in doc_ids.to_pylist()
        )
        return np.frombuffer(b"".join(digests), ">u4").astype(np.int64).reshape(-1, 4)


def _find_unit_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[word_bounds(data, text_offsets)[1]] = True
    return np.flatnonzero(is_boundary)
