"""Name lists and Java regular expressions for detecting PII and secrets."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    transform,
    upper,
    when,
)


@dataclass(frozen=True)
class Script:
    """A writing system's letters, common given names, and surname suffixes that indicate gender or descent."""

    name: str
    consonants: str
    vowels: str
    female: str
    male: str
    endings: str


SCRIPTS = (
    Script(
        "Latin",
        consonants="bcdfghjklmnprstvwz",
        vowels="aeiou",
        female="Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika "
        "Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula",
        male="Ahmed Alejandro Andreas Andrew Antoine Antonio Bob Carlos Charles Daniel David François George Hans "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas "
        "Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang",
        endings="ová ova eva ska ski ov ev",
    ),
    Script(
        "Cyrillic",
        consonants="бвгдзклмнпрстфх",
        vowels="аеиоу",
        female="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
        endings="ская ский ова ева ина ов ев ин",
    ),
    Script(
        "Greek",
        consonants="βγδζθκλμνπρτφχ",
        vowels="αεηιο",
        female="Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        male="Αλέξανδρος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        endings="ος ου ης ας η",
    ),
)

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora г-н г-жа"

# Keywords whose assigned values are treated as secrets.
SECRET_LABELS = "password passwd passphrase pwd secret token apikey api_key api-key access_key secret_key private_key"

# Prefixes of well-known access keys, mapped to the pattern for the rest of the key.
KEY_PREFIXES = {
    "AKIA|ASIA": "[A-Z0-9]{16}",
    "gh[pousr]_|sk_live_|sk-|xox[abp]-": r"[\w-]{20,}+",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Regex for each entity type. If several match a value, the first takes precedence.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@[\p{L}\p{N}][\p{L}\p{N}.-]{0,251}\.\p{L}{2,24}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
    "key": "|".join(f"(?:{prefix}){suffix}" for prefix, suffix in KEY_PREFIXES.items()),
}

CAPITALISED = r"\p{Lu}\p{Ll}[\p{L}\p{M}]{0,40}+"


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


GIVEN_NAME = regex_alternation(
    " ".join(f"{script.female} {script.male}" for script in SCRIPTS)
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_SECRET_LOOKBEHIND = rf"""(?<=[=:"' ])(?<=[=:][ "']{{0,4}})(?<=(?i:{regex_alternation(SECRET_LABELS)})["']? {{0,3}}[=:] {{0,3}}["']?)"""
_SECRET = rf"""{_SECRET_LOOKBEHIND}[^\s"']{{5,}}[^\s"'.,;)]"""
_QUOTED_HEX = r"""(?<=["'])\p{XDigit}{32,}+(?=["'])"""
_SURNAME = rf"(?:O')?{CAPITALISED}(?:-{CAPITALISED})?"
_PERSON = rf"(?=[\p{{Lu}}г]){_START}(?:{regex_alternation(TITLES)}\.? |{GIVEN_NAME} ){{1,4}}(?:\p{{Lu}}\. )?(?:von |van |de )?{_SURNAME}"


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all entity mentions in ``text``.

    A person is detected by a title or a known given name followed by a surname. Each word of a detected name is then
    matched anywhere in the text, including on its own or in uppercase.
    """
    person_names = array_join(regexp_extract_all(text, lit(_PERSON), 0), " ")
    name_words = array_except(
        regexp_extract_all(person_names, lit(CAPITALISED), 0), lit(TITLES.split())
    )
    name_alternatives = transform(
        name_words, lambda word: concat(lit("|"), word, lit("|"), upper(word))
    )
    static_pattern = "|".join([*ENTITY_PATTERNS.values(), _SECRET, _QUOTED_HEX])
    return concat(
        lit(f"{_START}(?:{static_pattern}"),
        array_join(name_alternatives, ""),
        lit(f"){_END}"),
    )


def classify_mention(value: Column) -> Column:
    """Return a mention's entity type: an ``ENTITY_PATTERNS`` key, or else ``given_name``, ``surname`` or ``secret``."""
    patterns = ENTITY_PATTERNS | {
        "given_name": f"(?iu){GIVEN_NAME}",
        "surname": r"\p{Lu}[\p{L}\p{M}]{1,41}",
    }
    return coalesce(
        *(
            when(value.rlike(f"^(?:{pattern})$"), entity_type)
            for entity_type, pattern in patterns.items()
        ),
        lit("secret"),
    )
