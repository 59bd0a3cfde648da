"""Line-first quality rules, in built-in SQL functions alone.

Every line is judged on its own, the lines that fail are removed, and a document that loses too much by that is
rejected. All of it happens within the document's row: nothing is shuffled, and a text of n words costs n log n.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardgate.functions.sql import let, literal, named_struct
from wardgate.llm.frames import flatten_document, wrapped
from wardgate.operators.rows import filter_without_pushdown

# Phrases of cookie banners, footers and placeholders. License notices are left in for the license scan.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "share this",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_NON_SYMBOL_PATTERN = literal("[^#*$%&|<>]+")
_MENU_BAR = "|"
_OTHER_MENU_SEPARATORS = ("•", "·", "›", " > ", " » ", " / ")
_DOUBLED_MARKS = ("!!", "??")
_SENTENCE_END = literal(r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]|:\s*+$""")
_POSITION = f"int(it & {2**32 - 1})"


@dataclass(frozen=True)
class QualityRules:
    """The limits for documents, and then those for single lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30
    max_symbols_per_word: float = 0.5
    max_doubled_marks_per_word: float = 0.2
    max_menu_separators_per_word: float = 0.15
    max_boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Every row with its measures, its `clean_text` and the verdict, which replace columns of their names.

    Of the text as it came: `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`, the lines
    with a word that equal an earlier line; `n_repeat_words`, the words in three-word windows that occur twice or
    more; and `base_failed`, if it is too short or too repetitive. Of the cleaning: `removed_lines`, each with its
    number from 1 and its first failed rule, and `n_lost_words`. `kept` is the verdict on both.

    A null text counts as empty, and so is rejected. Repeated rows are judged alike.
    """
    rows = wrapped(docs, "coalesce(text, '') AS text")
    rows = _with_generated_columns(rows, lines=r"split(text, '\n')")
    rows = _with_generated_columns(
        rows, line_words=f"transform(lines, line -> {_split_line_words('line')})"
    )
    rows = _with_generated_columns(
        rows,
        words="flatten(line_words)",
        faults=f"zip_with(lines, line_words, (line, found) -> {_first_failed_rule('line', 'size(found)', rules)})",
    )
    measures = {
        "n_words": "bigint(size(words))",
        "word_chars": "bigint(length(concat_ws('', words)))",
        "n_symbols": _symbol_count("text"),
        "n_dup_lines": let(
            "worded",
            "filter(lines, (line, i) -> size(line_words[i]) > 0)",
            "bigint(size(worded) - size(array_distinct(worded)))",
        ),
        "n_repeat_words": _count_repeated_words("words"),
        "n_lost_words": _total(
            "zip_with(faults, line_words, (fault, found) -> IF(fault IS NULL, 0, size(found)))"
        ),
    }
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    numbered_faults = (
        "transform(faults, (fault, i) -> named_struct('line', i + 1, 'rule', fault))"
    )
    return flatten_document(
        _with_generated_columns(rows, **measures),
        **{name: name for name in measures},
        removed_lines=f"filter({numbered_faults}, fault -> fault.rule IS NOT NULL)",
        clean_text=r"concat_ws('\n', filter(lines, (line, i) -> faults[i] IS NULL))",
        base_failed=base_failed,
        kept=f"NOT ({base_failed}) AND 100 * n_lost_words <= {rules.max_lost_percent} * n_words",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `assess_quality` keeps, with all their columns and with `text` cleaned."""
    assessed = assess_quality(wrapped(docs, "text"), rules)
    return flatten_document(
        filter_without_pushdown(assessed, "kept"), text="clean_text"
    )


def _with_generated_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns by a generator. From a projection, Catalyst may copy them into a lambda, to be run per element."""
    return rows.selectExpr("*", f"inline(array({named_struct(columns)}))")


def _first_failed_rule(line: str, words: str, rules: QualityRules) -> str:
    """The name of the first rule that a line fails, or null. Blank lines fail none."""
    phrases = literal(
        "|".join(re.escape(phrase.lower()) for phrase in rules.boilerplate_phrases)
        or "(?!)"
    )

    def exceeds(count: str, per_word: float) -> str:
        return f"{count} > greatest(1, {literal(per_word)} * {words})"

    # In a line that ends in a full stop, these belong to a sentence.
    other_separators = f"IF(endswith({line}, '.'), 0, {_count_occurrences(line, _OTHER_MENU_SEPARATORS)})"
    separators = f"{_count_occurrences(line, [_MENU_BAR])} + {other_separators}"
    faults = {
        "navigation": exceeds(separators, rules.max_menu_separators_per_word),
        "symbols": exceeds(_symbol_count(line), rules.max_symbols_per_word),
        "exclamations": exceeds(
            _count_occurrences(line, _DOUBLED_MARKS), rules.max_doubled_marks_per_word
        ),
        "boilerplate": f"{words} <= {rules.max_boilerplate_words} AND lower({line}) RLIKE {phrases}",
        "no_sentence": f"NOT (endswith({line}, '.') OR {line} RLIKE {_SENTENCE_END})",
    }
    cases = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in faults.items()
    )
    return f"CASE WHEN {words} = 0 THEN NULL {cases} END"


def _split_line_words(line: str) -> str:
    """Splitting at one plain character costs a fraction of matching every word."""
    for space in "\t\v\f\r":
        line = f"replace({line}, char({ord(space)}), ' ')"
    return f"array_remove(split({line}, ' '), '')"


def _symbol_count(text: str) -> str:
    return f"bigint(length(regexp_replace({text}, {_NON_SYMBOL_PATTERN}, '')))"


def _count_occurrences(text: str, marks: Iterable[str]) -> str:
    removed_bytes = {
        mark: f"octet_length({text}) - octet_length(replace({text}, {literal(mark)}))"
        for mark in marks
    }
    return " + ".join(
        f"({removed}) DIV {len(mark.encode())}"
        for mark, removed in removed_bytes.items()
    )


def _count_repeated_words(words: str) -> str:
    """Sorting brings equal windows together; each repeated one adds the words that the one before does not cover.

    Windows are first sorted as numbers, a hash above a position. Only those that share a hash are sorted as text.
    """

    def window(start: str) -> str:
        return f"{words}[{start}], {words}[{start} + 1], {words}[{start} + 2]"

    def with_twins(items: str, key: str) -> str:
        own, before, after = (
            key.format(item)
            for item in ("it", "get(sorted, i - 1)", "get(sorted, i + 1)")
        )
        return let(
            "sorted",
            f"sort_array({items})",
            f"filter(sorted, (it, i) -> {own} = {before} OR {own} = {after})",
        )

    hashed = f"transform(sequence(0, size({words}) - 3), i -> shiftleft(bigint(hash({window('i')})), 32) | i)"
    suspects = with_twins(hashed, "shiftright({}, 32)")
    spelled = f"transform({suspects}, it -> struct(concat_ws(' ', {window(_POSITION)}) AS text, {_POSITION} AS start))"
    starts = f"sort_array({with_twins(spelled, '{}.text')}.start)"
    covered = _total(
        "transform(starts, (start, i) -> least(3, start - get(starts, i - 1)))"
    )
    return f"IF(size({words}) < 4, 0L, {let('starts', starts, covered)})"


def _total(numbers: str) -> str:
    return f"aggregate({numbers}, 0L, (total, number) -> total + number)"
