"""Token-based expressions for normalizing and classifying free-text institution answers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.functions.text import normalize_case, recode_values
from studyloom.plans.better_fills import ANSWER_PLACEHOLDERS

# Canonical forms of words that are commonly abbreviated in institution names.
ABBREVIATIONS = {
    "ACAD": "ACADEMY",
    "AND": "&",
    "COLL": "COLLEGE",
    "INST": "INSTITUTE",
    "POLY": "POLYTECHNIC",
    "SAINT": "ST",
    "SCH": "SCHOOL",
    "TECH": "TECHNOLOGY",
    "UNI": "UNIVERSITY",
    "UNIV": "UNIVERSITY",
}
# Generic words that give the type of an institution without identifying it.
INSTITUTION_TYPES = (
    "ACADEMY",
    "COLLEGE",
    "INSTITUTE",
    "POLYTECHNIC",
    "SCHOOL",
    "UNIVERSITY",
)
# Prepositions that precede a name in a sentence, and the stop words that acronyms may omit.
LEADING_PREPOSITIONS = ("AT", "FROM", "IN", "TO")
STOP_WORDS = (*LEADING_PREPOSITIONS, "&", "A", "DE", "FOR", "OF", "THE")
# Words that suggest the answer is a sentence about the learner rather than just a name.
SENTENCE_WORDS = tuple(
    "AM ATTEND ATTENDED ATTENDING CURRENTLY ENROLLED GO GRADUATED I IM IS MY STUDENT STUDIED STUDY "
    "STUDYING WAS WENT".split()
)
# Used to detect runs of adjacent keys, such as "ASDF".
_KEYBOARD_ROWS = "1234567890|QWERTYUIOP|ASDFGHJKL|ZXCVBNM"
_NUMBER_PATTERN = r"\p{Nd}+|\b(?=[IVX])X{0,3}(?:I[VX]|V?I{0,3})\b"


def normalize_name(answer: Column) -> Column:
    """Convert an answer to upper case, strip punctuation and standardize abbreviations."""
    stripped = F.regexp_replace(answer, r"['’]|(?<=\b\p{L})\.(?=\p{L}\b)", "")
    tokens = tokenize(
        normalize_case(F.regexp_replace(stripped, r"[^\p{L}\p{M}\p{Nd}&]+", " "))
    )
    return F.array_join(
        F.transform(tokens, lambda token: recode_values(token, ABBREVIATIONS)), " "
    )


def tokenize(text: Column) -> Column:
    """Split normalized text on spaces, dropping empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def count_vocabulary_words(vocabulary: Sequence[str], text: Column) -> Column:
    """Count the distinct ``vocabulary`` words that occur in ``text``."""
    return F.size(F.array_intersect(tokenize(text), F.lit(list(vocabulary))))


def has_only_vocabulary_words(vocabulary: Sequence[str], text: Column) -> Column:
    """Check whether every word of ``text`` is in ``vocabulary``."""
    return F.size(F.array_except(tokenize(text), F.lit(list(vocabulary)))) == 0


def is_junk_answer(text: Column) -> Column:
    """Flag answers that are placeholders, have no letters, or are 4+ adjacent or repeated keys."""
    is_keyboard_mash = F.lit(_KEYBOARD_ROWS).contains(text) | (
        F.btrim(text, F.left(text, F.lit(1))) == ""
    )
    return (
        text.isin(*ANSWER_PLACEHOLDERS)
        | ~text.rlike(r"\p{L}")
        | ((F.length(text) >= 4) & is_keyboard_mash)
    )


def is_plausible_name(text: Column) -> Column:
    """Check for a distinctive word and at most one sentence word, allowing "Charles I School"."""
    return (
        count_vocabulary_words(SENTENCE_WORDS, text) <= 1
    ) & ~has_only_vocabulary_words(
        (*INSTITUTION_TYPES, *STOP_WORDS, *SENTENCE_WORDS), text
    )


def extract_numbers(text: Column) -> Column:
    """Extract the Arabic and Roman numerals, which distinguish otherwise identical names."""
    return F.array_join(
        F.array_remove(F.regexp_extract_all(text, F.lit(_NUMBER_PATTERN), 0), ""), " "
    )


def build_acronyms(name: Column) -> Column:
    """Return an array of a name's distinct acronyms, with and without stop words."""
    tokens = tokenize(name)
    expanded_tokens = tokenize(F.replace(name, F.lit(" & "), F.lit(" AND ")))
    variants = F.array(
        tokens,
        expanded_tokens,
        F.filter(tokens, lambda token: ~token.isin(*STOP_WORDS)),
    )

    def to_acronym(variant: Column) -> Column:
        return F.array_join(
            F.transform(variant, lambda token: F.left(token, F.lit(1))), ""
        )

    return F.array_distinct(F.transform(variants, to_acronym))
