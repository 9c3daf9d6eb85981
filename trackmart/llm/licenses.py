"""License notice detection using conditional compression.

The text around keywords such as "license" or "copyright" forms a candidate block. A block that contains a license
compresses better when Zstandard uses that license's text as a raw dictionary, so templates are ranked by bytes saved.
The top candidates are then diffed against the block word by word, which distinguishes similar licenses and reports any
changes in wording.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from trackmart.llm.batches import Batches, map_batches
from trackmart.llm.documents import select_id_and_text
from trackmart.llm.license_texts import DECISIVE_WORDS, TEMPLATES, Template

LICENSE_KEYWORD_PATTERN = r"licen[cs]|copyright|rights\W+reserved|permission|public\W+domain|creative\W+commons|\bcc(?:0|\W+by)\b"

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Fuzzy match limits: the minimum fraction of template words matched, and the maximum run of inserted words.
_MIN_MATCH_RATIO = 0.8
_MAX_INSERTION_WORDS = 6
_COMPRESSION_LEVEL = 9

_FINDING_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int32(),
        "differences": pa.list_(pa.string()),
    }
)
_FINDINGS_SCHEMA = "array<struct<license: string, start: bigint, end: bigint, saved_bytes: int, differences: array<string>>>"


class _Match(NamedTuple):
    merit: int
    first: int
    stop: int
    differences: list[str]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each document's `doc_id`, its sorted `licenses`, and the supporting `findings`.

    A finding has the `license`, zero-based `start` and `end` character offsets, `saved_bytes`, and the `differences`
    from the template, formatted as "template words -> document words" (empty for an exact match). Ties between
    templates are broken by bytes saved, then by template order.

    Texts are scanned in full; null or empty texts have no findings. Each input row produces one output row regardless
    of its id, so empty input gives empty output. No shuffle is required.
    """
    if invalid_texts := [
        template.text
        for template in templates
        if not re.search(LICENSE_KEYWORD_PATTERN, template.text, re.IGNORECASE)
    ]:
        raise ValueError(
            f"these templates have no cue word, so they could never be found: {invalid_texts}"
        )

    def scan_batches(batches: Batches) -> Batches:
        scanner = _Scanner(templates)
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            keyword_mask = pc.match_substring_regex(
                texts, LICENSE_KEYWORD_PATTERN, ignore_case=True
            ).to_pylist()
            findings = [
                (
                    scanner.findings(text.as_py().decode(errors="replace"))
                    if has_keyword
                    else []
                )
                for text, has_keyword in zip(texts, keyword_mask)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "findings": pa.array(findings, pa.list_(_FINDING_ARROW_TYPE)),
                }
            )

    findings_df = map_batches(
        select_id_and_text(docs),
        scan_batches,
        f"doc_id bigint, findings {_FINDINGS_SCHEMA}",
    )
    return findings_df.selectExpr(
        "doc_id", "sort_array(array_distinct(findings.license)) AS licenses", "findings"
    )


class _Scanner:
    def __init__(self, templates: Sequence[Template]):
        self._licenses = [template.license for template in templates]
        self._wordings = [
            _WORD_PATTERN.findall(template.text.lower()) for template in templates
        ]
        self._reach = 2 * max((len(template.text) for template in templates), default=1)
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        template_bytes = [" ".join(words).encode() for words in self._wordings]
        dictionaries = [
            zstandard.ZstdCompressionDict(data, zstandard.DICT_TYPE_RAWCONTENT)
            for data in template_bytes
        ]
        self._primed = [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
            for dictionary in dictionaries
        ]

    def findings(self, text: str) -> list[dict]:
        """Return findings sorted by offset. When findings from adjacent blocks overlap, keep the longer one."""
        candidates = [
            finding
            for start, end in self._blocks(text)
            for finding in self._find(list(_WORD_PATTERN.finditer(text, start, end)))
        ]
        deduplicated: list[dict] = []
        for finding in sorted(candidates, key=lambda finding: finding["start"]):
            if not deduplicated or finding["start"] >= deduplicated[-1]["end"]:
                deduplicated.append(finding)
            elif (
                finding["end"] - finding["start"]
                > deduplicated[-1]["end"] - deduplicated[-1]["start"]
            ):
                deduplicated[-1] = finding
        return deduplicated

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield bounded-length spans so that every keyword falls in one with enough context on both sides."""
        covered_until = -1
        for keyword_match in re.finditer(LICENSE_KEYWORD_PATTERN, text, re.IGNORECASE):
            if keyword_match.start() > covered_until:
                covered_until = keyword_match.start() + self._reach
                yield max(
                    keyword_match.start() - self._reach, 0
                ), covered_until + self._reach

    def _find(self, word_matches: list[re.Match]) -> Iterator[dict]:
        """Yield the best verified template match in a block, then recurse on the words before and after it."""
        words = [word[0].lower() for word in word_matches]
        block = " ".join(words)
        if not re.search(LICENSE_KEYWORD_PATTERN, block):
            return
        baseline_size = len(self._plain.compress(block.encode()))
        saved_bytes = [
            baseline_size - len(compressor.compress(block.encode()))
            for compressor in self._primed
        ]
        best_idx, best_match = None, None
        for template_idx in sorted(
            range(len(saved_bytes)), key=lambda idx: -saved_bytes[idx]
        ):
            if saved_bytes[template_idx] <= (
                saved_bytes[best_idx] // 2 if best_match else 0
            ):
                break
            match = _match_template(self._wordings[template_idx], words)
            if match and (not best_match or match.merit > best_match.merit):
                best_idx, best_match = template_idx, match
        if best_match:
            span = (
                word_matches[best_match.first].start(),
                word_matches[best_match.stop - 1].end(),
            )
            yield dict(
                zip(
                    _FINDING_ARROW_TYPE.names,
                    (
                        self._licenses[best_idx],
                        *span,
                        saved_bytes[best_idx],
                        best_match.differences,
                    ),
                )
            )
            yield from self._find(word_matches[: best_match.first])
            yield from self._find(word_matches[best_match.stop :])


def _match_template(template_words: list[str], words: list[str]) -> _Match | None:
    """Fuzzy-match a template in `words`. Return None if too few words match, or a decisive word or number differs."""
    word_set = set(words)
    min_matches = _MIN_MATCH_RATIO * len(template_words)
    if sum(word in word_set for word in template_words) < min_matches:
        return None
    chains: list[list] = []
    for run in SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_matching_blocks()[:-1]:
        if (
            not chains
            or run.b - chains[-1][-1].b - chains[-1][-1].size > _MAX_INSERTION_WORDS
        ):
            chains.append([])
        chains[-1].append(run)
    best_chain = max(chains, key=lambda runs: sum(run.size for run in runs))
    num_matches = sum(run.size for run in best_chain)
    start = best_chain[0].b
    stop = best_chain[-1].b + best_chain[-1].size

    edits, template_pos, text_pos = [], 0, start
    for template_start, text_start, size in [
        *best_chain,
        (len(template_words), stop, 0),
    ]:
        edits.append(
            (template_words[template_pos:template_start], words[text_pos:text_start])
        )
        template_pos = template_start + size
        text_pos = text_start + size
    changed_words = [word for deleted, inserted in edits for word in deleted + inserted]
    if num_matches < min_matches or any(
        word in DECISIVE_WORDS or word[0].isdigit() for word in changed_words
    ):
        return None
    differences = [
        " ".join([*deleted, "->", *inserted])
        for deleted, inserted in edits
        if deleted or inserted
    ]
    return _Match(num_matches - len(changed_words), start, stop, differences)
