"""PII detection: regex patterns for structured identifiers and heuristics for person names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    concat,
    lit,
    pmod,
    regexp_replace,
    reverse,
    size,
    sort_array,
    transform,
    when,
)

from cartlake.llm.columns import find_all

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = r"\p{XDigit}{1,4}"
_MAILBOX_CHARACTER = r"[\p{L}\p{N}._%+-]"

# Identifier patterns by PII type. If several match at the same position, the first takes precedence.
PII_PATTERNS = {
    "email": _MAILBOX_CHARACTER + r"++@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE)[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    "card": r"[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "ipv4": rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.[0-9])",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}"
        r"|\+[1-9][0-9]{0,2}(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){7,12}"
    ),
}

# Given names that are rarely also common words, keyed by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Isabel Jane Jennifer "
        "Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David Diego François George Hans Jacques James Javier John Jorge José "
        "Joseph Juan Klaus Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Господин Госпожа".split()

_TITLE = f"(?:{'|'.join(TITLES)})"
_GIVEN = f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
_NAME_WORD = r"\p{Lu}(?:'\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_PERSON = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
    rf"(?:(?:{_TITLE}\.? ){{1,3}}+{_NAME_WORD}(?: {_NAME_WORD})?|(?:{_GIVEN} ){{1,3}}{_NAME_WORD})"
)
_NUMBER_FORMATS = "|".join(
    pattern for pii_type, pattern in PII_PATTERNS.items() if pii_type != "email"
)
_IDENTIFIER = (
    rf"(?<![\p{{L}}\p{{N}}])(?:(?<!{_MAILBOX_CHARACTER}){PII_PATTERNS['email']}"
    rf"|(?=[A-Za-f]{{0,4}}+[0-9+(:])(?:{_NUMBER_FORMATS})(?![0-9]))"
)


def name_words(text: Column) -> Column:
    """Extract the distinct words of person names: words after a title, or known given names plus the next word."""
    person_names = array_join(find_all(text, _PERSON), " ")
    return array_except(find_all(person_names, _NAME_WORD), lit(TITLES))


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches any identifier and any occurrence of a text's `name_words`, even standalone."""
    name_alternation = array_join(sort_array(names, asc=False), "|")
    name_pattern = concat(
        lit(r"|(?<!\p{L})(?=\p{Lu})(?:"), name_alternation, lit(r")(?!\p{L})")
    )
    return concat(lit(_IDENTIFIER), when(size(names) > 0, name_pattern).otherwise(""))


def has_mention(text: Column) -> Column:
    """Return whether `mention_pattern` matches a text. A cheap prefilter skips the identifier regex for most texts."""
    return coalesce(
        (text.rlike("[0-9@:]") & text.rlike(_IDENTIFIER)) | text.rlike(_PERSON),
        lit(False),
    )


def classify_mention(mention: Column) -> Column:
    """Return the matching `PII_PATTERNS` key or `name`, or null for a card-like number that fails the Luhn check."""

    def matches_type(pii_type: str) -> Column:
        return mention.rlike(f"^(?:{PII_PATTERNS[pii_type]})$")

    is_invalid_card = matches_type("card") & ~mention.endswith(
        luhn_digit(regexp_replace(mention, ".$", ""))
    )
    return when(
        ~is_invalid_card,
        coalesce(
            *(when(matches_type(pii_type), pii_type) for pii_type in PII_PATTERNS),
            lit("name"),
        ),
    )


def luhn_digit(number: Column) -> Column:
    """Compute the Luhn check digit for the digits in `number`."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = reverse(find_all(number, "[0-9]")).cast("array<int>")
    terms = transform(
        digits, lambda digit, i: when(i % 2 == 0, doubled[digit]).otherwise(digit)
    )
    return pmod(aggregate(terms, lit(0), lambda acc, term: acc - term), 10).cast(
        "string"
    )
