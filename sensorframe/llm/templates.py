"""Normalize text to a template by replacing numbers, names and units with typed placeholders.

"Maria walks 12 miles" and "Ken Ito walks twenty-five km" both become ``<name> walks <number> <unit>``, since adjacent
placeholders of the same type collapse into one slot. Case, punctuation and whitespace are ignored for all other words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PLACEHOLDERS = [NUMBER, NAME, UNIT]

# Kana and Chinese characters are written without spaces, so each character is treated as a word.
_CJK_RANGES = r"\u3041-\u30fa\u3400-\u9fff"
# Any other letter. Listing a-z first halves the matching time.
_LETTER = rf"[a-z[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]]"
_DIGITS = r"[0-9]++(?:[.,][0-9]++)*+"
_CURRENCY_SIGNS = "$€£¥"
# Matches a run of letters, a number with its separators, a unit symbol, or a single CJK character.
_TOKEN = rf"{_LETTER}+|{_DIGITS}|[%°{_CURRENCY_SIGNS}{_CJK_RANGES}]"
# Used to reorder "$5" as "5 $", matching the word order of "five dollars".
_PRICE = rf"([{_CURRENCY_SIGNS}])\s*+({_DIGITS})"

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    half dozen twice thrice
""".split()

# Units of length, mass, volume, time, currency, etc. Those with a regular plural go in the first list.
_COUNTED_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound lb
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee peso
    degree watt volt joule calorie
""".split()
_OTHER_UNITS = """
    mm cm m km inch inches foot feet ft mg g kg oz ml l sec min hr mph kph yen $ € £ ¥ percent % ° celsius fahrenheit
    per square cubic
""".split()
_UNITS = [*_COUNTED_UNITS, *(f"{unit}s" for unit in _COUNTED_UNITS), *_OTHER_UNITS]

# Common sentence-initial English words, which are not treated as names when capitalized.
_SENTENCE_STARTERS = """
    a an the this that these those each every all some i you he she it we they his her their there
    and but or so then if after before when while since at by for from in of on to with
    how what which who why where is are was were do does did can find calculate compute given let suppose
""".split()


def _template_word(token: Column, word: Column) -> Column:
    return (
        F.when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(_NUMBER_WORDS), NUMBER
        )
        .when(word.isin(_UNITS), UNIT)
        .when((token != word) & ~word.isin(_SENTENCE_STARTERS), NAME)
        .otherwise(word)
    )


def is_slot(template_word: Column) -> Column:
    return template_word.isin(PLACEHOLDERS)


def canonicalise(df: DataFrame, key: Column, text: Column) -> DataFrame:
    """Return each row's ``key``, lowercased ``words`` and ``template``, whose terms are words and placeholders.

    ``starts`` holds the 1-based position of each term's first word, followed by the position after the last word.
    """

    def template_word_at(pos: Column) -> Column:
        return F.get("typed", pos - 1)

    def is_term_start(pos: Column) -> Column:
        return (
            ~template_word_at(pos).eqNullSafe(template_word_at(pos - 1))
            | ~is_slot(template_word_at(pos))
            | (pos == 1)
        )

    tokens = F.regexp_extract_all(
        F.regexp_replace(text, _PRICE, " $2$1"), F.lit(_TOKEN), 0
    )
    return (
        df.select(key.alias("key"), tokens.alias("tokens"))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("typed", F.zip_with("tokens", "words", _template_word))
        .withColumn(
            "starts", F.filter(F.sequence(F.lit(1), F.size("typed") + 1), is_term_start)
        )
        .withColumn(
            "template",
            F.transform(F.slice("starts", 1, F.size("starts") - 1), template_word_at),
        )
        .select("key", "words", "template", "starts")
    )
