"""Lowercase reference data on person and street names, used by the PII operator."""

FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
NAME = "name"

# Common given names by script and gender. Names that are also ordinary words, such as Will or Grace, are excluded.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE_NAME,
    ): """alice amanda amelia ana anna anne barbara camille carmen catherine charlotte chloe claire
        claudia elena elizabeth emily emma fatima francesca giulia hannah helen ingrid isabel jane jennifer jessica
        julia karen katharina laura linda lisa lucía margaret maria marie maría mary michelle monika nancy nathalie
        olivia patricia priya rachel rebecca sabine sandra sarah sofia sophie susan ursula""".split(),
    (
        "LATIN",
        MALE_NAME,
    ): """ahmed alejandro alexander andreas andrew anthony antonio benjamin brian carlos charles
        christopher daniel david edward eric françois george giovanni hans henry jacques james javier john jorge josé
        joseph juan jürgen kevin klaus luis manuel marco matthew michael miguel mohammed nicolas oliver pablo patrick
        paul pedro peter philippe pierre rahul richard robert stefan steven thomas william wolfgang""".split(),
    (
        "CYRILLIC",
        FEMALE_NAME,
    ): "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "CYRILLIC",
        MALE_NAME,
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    (
        "GREEK",
        FEMALE_NAME,
    ): "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη ιωάννα μαρία".split(),
    (
        "GREEK",
        MALE_NAME,
    ): "αθανάσιος βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}

# Honorifics in English, German, French, Spanish, Russian and Greek, keyed by the kind of given name they precede.
TITLES = {
    FEMALE_NAME: (
        "mrs",
        "ms",
        "miss",
        "frau",
        "madame",
        "mme",
        "señora",
        "sra",
        "госпожа",
        "κυρία",
    ),
    MALE_NAME: ("mr", "sir", "herr", "monsieur", "señor", "sr", "господин", "κύριος"),
    NAME: ("dr", "prof", "mx"),
}

# Gender-specific suffixes of Russian and Greek surnames.
GENDERED_ENDINGS = (
    "ова",
    "ева",
    "ина",
    "ская",
    "ов",
    "ев",
    "ин",
    "ский",
    "ος",
    "ου",
    "ης",
    "ας",
)

# Street types by language, and the particles that can appear between the street type and the name.
STREET_WORDS = {
    "english": (
        "street",
        "avenue",
        "road",
        "lane",
        "boulevard",
        "parkway",
        "st",
        "ave",
        "rd",
        "blvd",
    ),
    "french": ("rue", "avenue", "boulevard", "impasse", "allée", "quai"),
    "german": ("straße", "strasse", "gasse", "allee", "weg", "platz"),
    "spanish": ("calle", "avenida", "paseo"),
}
STREET_PARTICLES = ("de", "del", "des", "du", "la", "las", "los")

# Consonants and vowels used to generate synthetic names in each script.
CONSONANTS_AND_VOWELS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιο"),
}
