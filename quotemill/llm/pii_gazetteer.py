"""Lowercase gazetteers for the PII labelers. These are seed lists and need not be exhaustive."""

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """alice andrew anna anne antonio barbara carlos carmen catherine charles claire daniel david elena elizabeth
    emily emma francisco george hans helen isabel jacques james jane javier jean jennifer john jose josé joseph juan
    julia jürgen karl klaus laura linda lucia luis manuel margaret maria maría marie mary michael michel monika nicolas
    olivia patricia paul pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas
    ursula william wolfgang""".split()
)

TITLES = frozenset(
    "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra".split()
)

STREET_WORDS = frozenset(
    "avenue ave boulevard blvd court drive lane place road rd square street st way".split()
)

MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo".split()
)

# Codes of countries that use IBANs.
IBAN_COUNTRIES = frozenset(
    "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se sk".split()
)

# Card number prefixes (IINs) of the major card networks.
CARD_PREFIXES = (
    "30",
    "34",
    "35",
    "36",
    "37",
    "38",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Words indicating that a capitalised phrase names an organisation, a place or a document.
INSTITUTION_WORDS = frozenset(
    """act agency airport association bank center church city college company corporation council county department
    foundation group hospital hotel inc institute library license ltd ministry museum office park public river school
    society software state states station the university""".split()
)

# User names of role-based email addresses, which do not identify a person.
ROLE_MAILBOXES = frozenset(
    "abuse admin contact help info noreply office postmaster sales support webmaster".split()
)

# Prefixes of private, loopback and other reserved IP ranges.
LOCAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")

# Context words that typically precede each kind of PII.
_MAIL_CUES = frozenset("contact email mail reach write".split())
_PHONE_CUES = frozenset(
    "call cell fax mobile phone reach tel telefon telephone teléfono téléphone".split()
)
_PAYMENT_CUES = frozenset(
    "account amex bank card compte credit cuenta debit iban konto mastercard pay visa".split()
)
PERSONAL_CUES = {
    "email": _MAIL_CUES,
    "ip": frozenset("client connected ip logged login user visitor".split()),
    "card": _PAYMENT_CUES,
    "phone": _PHONE_CUES,
    "name": TITLES
    | frozenset(
        "author contact customer dear name named nom nombre patient regards signed".split()
    ),
    "address": frozenset(
        "address adresse deliver dirección home live lives living resides ship".split()
    ),
    "birthdate": frozenset(
        "birth birthday born dob geboren nacida nacido né née".split()
    ),
    "ssn": frozenset("security social ssn taxpayer".split()),
    "iban": _PAYMENT_CUES,
    "account": _PAYMENT_CUES,
    "telephone": _PHONE_CUES,
    "mailbox": _MAIL_CUES,
}

# Context words that typically precede a non-PII identifier, such as an order or version number.
IMPERSONAL_CUES = frozenset(
    "build doi invoice isbn issn model order part published release serial sku ticket tracking updated version".split()
)
