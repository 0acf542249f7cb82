"""Normalize text into templates by replacing numbers, names and units with typed placeholders."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wickmill.llm.blocks import (
    SpanHasher,
    TextBlock,
    mix64,
    sizes_to_offsets,
    find_hash_positions,
    hash_word_windows,
    hash_words,
)

WORD, NUMBER, UNIT, NAME = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time and money. Those with regular plurals are listed first.
_COUNTABLE_UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
mile acre hectare milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre
gallon quart pint cup second minute hour day week month year dollar cent euro degree""".split()
UNIT_WORDS = [
    *_COUNTABLE_UNITS,
    *(f"{unit}s" for unit in _COUNTABLE_UNITS),
    *"inch inches foot feet mm cm km ft mg kg oz lb lbs ml mph kph usd eur percent".split(),
]
# Abbreviations that count as units only when they directly follow a number.
SHORT_UNITS = "m g l s h min hr mi".split()
# Words that often start a sentence or a question, so capitalization does not imply a name.
COMMON_WORDS = """a an the this that these those each every all some any i you he she it we they his
her its their there what which who when where why how if and but or so then in on at of for to from
by with as after before is are was were be do does did can will find calculate compute determine
solve suppose let given""".split()

_LETTER, _DIGIT, _SIGN, _IDEOGRAPH = 1, 2, 3, 4


class TypedTokens(NamedTuple):
    """Parallel token arrays: text index, position in that text, lowercase hash and token type."""

    owners: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    types: np.ndarray


def tokenize_with_types(texts: Sequence[str]) -> TypedTokens:
    """Tokenize texts into words, numbers, units and names, ignoring punctuation and whitespace.

    Any capitalized word that is not a common word is a name. Each ideograph is a separate token.
    """
    block = TextBlock(texts)
    char_classes = block.per_character(_classify_character, np.uint8)
    digit_idx = np.flatnonzero(char_classes[:-2] == _DIGIT)
    between_digits = digit_idx[char_classes[digit_idx + 2] == _DIGIT] + 1
    char_classes[
        between_digits[np.isin(block.points[between_digits], [ord(c) for c in ".,/:"])]
    ] = _DIGIT
    # Alternate the character class so that adjacent ideographs do not merge into one run.
    char_classes[::2] += char_classes[::2] == _IDEOGRAPH
    starts, ends, text_ids = block.runs(char_classes)
    hashes = SpanHasher(block, str.lower)(starts, ends)

    is_upper = block.per_character(str.isupper, bool)
    types = np.where(is_upper[starts] & ~is_upper[starts + 1], NAME, WORD)
    types[char_classes[starts] == _DIGIT] = NUMBER
    types[char_classes[starts] == _SIGN] = UNIT
    lexicon = {WORD: COMMON_WORDS, NUMBER: NUMBER_WORDS, UNIT: UNIT_WORDS}
    lexicon_types = np.repeat(list(lexicon), [len(words) for words in lexicon.values()])
    lexicon_idx = find_hash_positions(
        hash_words([w for words in lexicon.values() for w in words]), hashes
    )
    types[lexicon_idx >= 0] = lexicon_types[lexicon_idx[lexicon_idx >= 0]]
    after_number = (
        np.flatnonzero((types[:-1] == NUMBER) & (text_ids[:-1] == text_ids[1:])) + 1
    )
    types[
        after_number[
            find_hash_positions(hash_words(SHORT_UNITS), hashes[after_number]) >= 0
        ]
    ] = UNIT

    positions = (
        np.arange(len(text_ids)) - sizes_to_offsets(block.per_text(text_ids))[text_ids]
    )
    return TypedTokens(text_ids, positions, hashes, types)


def tokenize_literal_and_slotted(
    texts: Sequence[str],
) -> tuple[TypedTokens, TypedTokens]:
    """Return two tokenizations: literal words, and one with a slot per name, number or unit.

    Name boundaries depend on capitalization, so a copy with different casing matches only in the
    literal tokenization.
    """
    tokens = tokenize_with_types(texts)
    return tokens._replace(
        types=np.full_like(tokens.types, WORD)
    ), _merge_adjacent_slots(tokens)


def hash_template_windows(
    tokens: TypedTokens, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start indices and hashes of ``width``-token windows, templated first and then literal.

    A window without a placeholder is emitted only in its literal form.
    """
    is_slot = tokens.types != WORD
    if is_slot.any():
        starts, template_hashes = hash_word_windows(
            _canonical_token_hashes(tokens), tokens.owners, width
        )
        slots_before = sizes_to_offsets(is_slot)
        has_slot = slots_before[starts + width] > slots_before[starts]
        yield starts[has_slot], template_hashes[has_slot]
    yield hash_word_windows(tokens.values, tokens.owners, width)


def hash_text_templates(tokens: TypedTokens, num_texts: int) -> np.ndarray:
    """Return one hash per text, invariant to the values of its numbers, names and units."""
    hashes = np.zeros(num_texts, np.uint64)
    np.add.at(
        hashes,
        tokens.owners,
        mix64(_canonical_token_hashes(tokens) + tokens.positions.astype(np.uint64)),
    )
    return hashes


def _canonical_token_hashes(tokens: TypedTokens) -> np.ndarray:
    placeholders = hash_words(["<word>", "<number>", "<unit>", "<name>"])
    return np.where(tokens.types != WORD, placeholders[tokens.types], tokens.values)


def _merge_adjacent_slots(tokens: TypedTokens) -> TypedTokens:
    """Merge adjacent slots of the same type into one token, such as "Mary Lou" or "twenty-five"."""
    text_ids, positions, hashes, types = tokens
    is_continuation = (positions > 0) & (types != WORD) & (types == np.roll(types, 1))
    run_starts = np.flatnonzero(~is_continuation)
    continuations = np.flatnonzero(is_continuation)
    run_ids = np.searchsorted(run_starts, continuations) - 1
    merged_hashes = hashes[run_starts]
    np.add.at(
        merged_hashes,
        run_ids,
        mix64(
            hashes[continuations]
            + (continuations - run_starts[run_ids]).astype(np.uint64)
        ),
    )
    text_ids = text_ids[run_starts]
    positions = (
        np.arange(len(text_ids)) - sizes_to_offsets(np.bincount(text_ids))[text_ids]
    )
    return TypedTokens(text_ids, positions, merged_hashes, types[run_starts])


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return _SIGN if category == "Sc" or character in "%°" else 0
