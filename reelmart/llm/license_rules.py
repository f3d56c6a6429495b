"""Signature rules used by ``license_scan`` to detect licences and rights reservations.

Patterns match whole words in normalised text, which is lower-cased with each run of ASCII punctuation replaced
by one space: "CC BY-NC 4.0" becomes ``cc by nc 4 0``. Each entry is ``(label, keywords, pattern)``, and a pattern
is evaluated only if the text contains one of its keywords. Within a rule kind, the earlier rule wins a tie.
"""

from enum import IntEnum
from typing import NamedTuple


class RuleKind(IntEnum):
    """Signature type. The value is both its priority and its confidence as a percentage."""

    MENTION = 40
    NAME = 60
    VERSIONED_NAME = 75
    ADDRESS = 85
    LICENSE_TEXT = 90
    TAG = 99


class Rule(NamedTuple):
    kind: RuleKind
    label: str
    keywords: str
    pattern: str


# Literal phrases that are always reported, regardless of overlapping rule matches.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_SHORT_VERSION_PREFIX = f"(?:v| {_VERSION_PREFIX})?"
_SPDX = "spdx license identifier"
_GPL = f"general public {_LICENSE}"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_CC = "creative commons attribution"
_CC_SITE = "creativecommons org"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Machine-readable SPDX tags in file headers.
_TAGS = (
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("afl", "spdx", rf"{_SPDX} afl \d \d"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0"),
    ("apache-1.1", "spdx", f"{_SPDX} apache 1 1"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{_SPDX} bsd 4 clause"),
    ("boost", "spdx", f"{_SPDX} bsl 1 0"),
    ("busl", "spdx", f"{_SPDX} busl 1 1"),
    ("cc-by", "spdx", rf"{_SPDX} cc by \d \d"),
    ("cc-by-nc", "spdx", rf"{_SPDX} cc by nc \d \d"),
    ("cc-by-nc-nd", "spdx", rf"{_SPDX} cc by nc nd \d \d"),
    ("cc-by-nc-sa", "spdx", rf"{_SPDX} cc by nc sa \d \d"),
    ("cc-by-nd", "spdx", rf"{_SPDX} cc by nd \d \d"),
    ("cc-by-sa", "spdx", rf"{_SPDX} cc by sa \d \d"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("cddl", "spdx", f"{_SPDX} cddl 1 [01]"),
    ("epl-1.0", "spdx", f"{_SPDX} epl 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("eupl", "spdx", f"{_SPDX} eupl 1 [012]"),
    ("gfdl", "spdx", f"{_SPDX} gfdl 1 [123]"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.0", "spdx", f"{_SPDX} lgpl 2 0"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-1.1", "spdx", f"{_SPDX} mpl 1 1"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("odbl", "spdx", f"{_SPDX} odbl 1 0"),
    ("ofl", "spdx", f"{_SPDX} ofl 1 [01]"),
    ("proprietary", "spdx", f"{_SPDX} (?:unlicensed|licenseref proprietary)"),
    ("sspl", "spdx", f"{_SPDX} sspl 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
)

# Sentences unique to a single licence.
_LICENSE_TEXTS = (
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "agpl-3.0",
        "remote",
        "remote network interaction use with the gnu general public license",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "applicable",
        "unless required by applicable law or agreed to in writing software distributed",
    ),
    (
        "artistic",
        "semblance",
        "some semblance of artistic control over the development of the package",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    (
        "boost",
        "organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of (?:\S+ ){1,24}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "busl",
        "licensor",
        "the licensor may make an additional use grant above permitting limited production use",
    ),
    (
        "cc0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights to",
    ),
    ("cddl", "cddl", "include this cddl header (?:notice )?in each file"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "gpl-2.0",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "gnu general public license is a free copyleft license for software and other kinds",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "permission",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    ("mpl-1.1", "initial", "the initial developer of the original code is"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "ms-pl",
        "governs",
        "this license governs use of the accompanying software if you use the software you accept",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this file via any medium is strictly prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \S+ may be reproduced"),
    ("public-domain", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# URLs where licences are published.
_URLS = (
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", "opensource org licenses? apache 2 0"),
    ("boost", "boost", "boost org license 1 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("cc-by", "creativecommons", f"{_CC_SITE} licenses by"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} licenses by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} licenses by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} licenses by nc sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} licenses by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} licenses by sa"),
    ("cc0", "creativecommons", f"{_CC_SITE} publicdomain zero"),
    ("cecill", "cecill", "cecill info licences"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl", "gnu", "gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", f"{_CC_SITE} publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Versioned names, for licences whose terms differ between versions.
_VERSIONED_NAMES = (
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero {_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl agpl3 agplv3", f"(?:gnu )?agpl{_SHORT_VERSION_PREFIX}3(?: 0)?"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache apache2 apachev2",
        f"apache{_SHORT_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?",
    ),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_LICENSE})",
    ),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-1.0", "gnu", f"gnu {_GPL} {_BY_FSF}{_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "gnu", f"gnu {_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {_GPL}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"(?:gnu )?gpl{_SHORT_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gnu", f"gnu {_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {_GPL}"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"(?:gnu )?gpl{_SHORT_VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {_GPL} {_BY_FSF}{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"(?:gnu )?lgpl{_SHORT_VERSION_PREFIX}2 1"),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"(?:gnu )?lgpl{_SHORT_VERSION_PREFIX}3(?: 0)?"),
    ("mpl-1.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
)

_NAMES = (
    # Creative Commons, by abbreviation and by name in English, German, French and Spanish.
    ("cc-by", "cc", "cc by"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc", "cc by (?:nc sa|sa nc)"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cc-by", "attribution", _CC),
    ("cc-by-nc", "attribution", f"{_CC} {_NC}"),
    ("cc-by-nc-nd", "attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "attribution", f"{_CC} {_ND}"),
    ("cc-by-sa", "attribution", f"{_CC} {_SA}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    (
        "cc-by-nd",
        "namensnennung",
        "creative commons namensnennung keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "commerciale", f"{_CC} pas d(?: |’)utilisation commerciale"),
    ("cc-by-nd", "modification", f"{_CC} pas de modification"),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    (
        "cc-by",
        "atribución reconocimiento",
        "creative commons (?:atribución|reconocimiento)",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "creative commons (?:atribución|reconocimiento) sin ?derivadas",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    # Copyleft software licences.
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", f"cecill(?: [bc])? {_LICENSE}|{_LICENSE} cecill"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("erlang", "erlang", f"erlang public {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("gpl", "gnu", f"gnu (?:{_GPL}|gpl|public {_LICENSE})"),
    ("gpl", "générale", "licence publique générale (?:de )?gnu"),
    ("gpl", "pública", "licencia pública general (?:de )?gnu"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("lgpl", "lesser library", f"(?:gnu )?(?:lesser|library) (?:gnu )?(?:{_GPL}|gpl)"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    # Permissive software licences.
    ("0bsd", "bsd", "zero clause bsd|bsd zero clause"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apache", "apache", "apache lizenz|licen(?:ce|cia) apache"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {_LICENSE}"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("blue-oak", "oak", f"blue oak model {_LICENSE}"),
    ("boost", "boost", f"boost software {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style )?(?:{_LICENSE}d?|lizenz)|licen(?:ce|cia) bsd"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("freetype", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("mit", "mit", f"mit (?:style )?{_LICENSE}d?"),
    ("mit", "mit", "(?:der|die|einer) mit lizenz|licen(?:ce|cia) mit"),
    ("mit", "expat x11", f"(?:expat|x11) {_LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("python", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?(?:notice and )?|document ){_LICENSE}",
    ),
    ("wtfpl", "wtfpl", f"wtfpl(?: {_LICENSE})?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    # Documents, data, fonts and hardware.
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("etalab", "ouverte", "licence ouverte"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "attribution odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("open-game", "game", f"open game {_LICENSE}"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    # Licences that restrict use, and reservations of rights.
    ("busl", "business", f"business source {_LICENSE}"),
    ("commons-clause", "clause", f"commons clause {_LICENSE} condition"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "rail openrail", "(?:creativeml|bigscience|bigcode) open ?rail"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|strict|shield|perimeter|small business|free trial)",
    ),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "no-text-mining",
        "mining",
        r"rights? (?:\S+ ){0,4}text and data mining (?:\S+ ){0,8}reserved",
    ),
    (
        "no-text-mining",
        "train training",
        "not be used (?:to train|for training) (?:ai|artificial|machine learning)",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
)

# Terms that suggest a licence without giving its full name.
_MENTIONS = (
    ("agpl", "agpl", "agpl"),
    ("cddl", "cddl", "cddl"),
    ("copyright", "copyright ©", r"(?:copyright (?:c |© )?|© )(?:19|20)\d\d"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("eupl", "eupl", "eupl"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("odbl", "odbl", "odbl"),
    (
        "public-domain",
        "domain domaine dominio gemeinfrei",
        "public domain|domaine public|dominio público|gemeinfrei",
    ),
    ("sspl", "sspl", "sspl"),
)

RULES = tuple(
    Rule(kind, *entry)
    for kind, entries in (
        (RuleKind.TAG, _TAGS),
        (RuleKind.LICENSE_TEXT, _LICENSE_TEXTS),
        (RuleKind.ADDRESS, _URLS),
        (RuleKind.VERSIONED_NAME, _VERSIONED_NAMES),
        (RuleKind.NAME, _NAMES),
        (RuleKind.MENTION, _MENTIONS),
    )
    for entry in entries
)
