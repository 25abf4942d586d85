"""Signature rules for detecting licenses and other rights statements.

Each pattern is a regular expression over lowercase words separated by single spaces, with punctuation removed,
so "CC-BY 4.0" becomes ``cc by 4 0``. ``\\w+`` matches any word. Uppercase words are keywords: they must appear
in every match, and the rule runs only on texts that contain them. At equal priority, earlier rules take precedence.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int
    pattern: str


# Priorities, from strongest to weakest evidence: an SPDX tag, text from the license itself, a license notice,
# a link to the license, or just its name.
TAG = 100
TEXT = 95
NOTICE = 90
LINK = 80
NAME = 60

_SPDX = "SPDX license identifier"
_VERSION = "(version |ver |v |v)?"
_LATER = "( only| or later)?"
_GRANT = "as published by the free software FOUNDATION (either )?version"
_CC = "creative COMMONS (licen[cs]e )?"
_CC_LINK = "CREATIVECOMMONS org licenses"
_NC = "(noncommercial|non commercial)"
_SA = "(sharealike|share alike)"
_ND = "(noderivatives|noderivs|no derivatives|no derivs|no derivative works)"

_SIGNATURES = {
    # Permissive software licenses
    "mit-0": [
        (TAG, f"{_SPDX} MIT 0"),
        (TEXT, "MIT no ATTRIBUTION"),
    ],
    "mit": [
        (TAG, f"{_SPDX} MIT"),
        (
            TEXT,
            "permission is HEREBY granted free of CHARGE to any person obtaining a copy of this software",
        ),
        (
            TEXT,
            "this permission notice shall be included in all copies or SUBSTANTIAL PORTIONS of the software",
        ),
        (NOTICE, "under the MIT license"),
        (
            NOTICE,
            "(licen[cs]ed|released|distributed|available|published) under (an |the )?MIT",
        ),
        (NOTICE, "(the terms of|governed by) (an|the) MIT (style )?licen[cs]e"),
        (NOTICE, "(unter der|sous licence|bajo la licencia) MIT"),
        (LINK, "(opensource org|choosealicense com) licenses? MIT"),
        (LINK, "MIT license org"),
        (NAME, "MIT (x11 |expat )?(licen[cs]ed?|lizenz)"),
        (NAME, "EXPAT licen[cs]e"),
    ],
    "apache-2": [
        (TAG, f"{_SPDX} APACHE 2 0"),
        (TEXT, "how to apply the APACHE license to your work"),
        (
            TEXT,
            "terms and conditions for use REPRODUCTION and distribution as defined by sections 1 through 9",
        ),
        (NOTICE, "APACHE license version 2"),
        (
            NOTICE,
            "licensed to the APACHE software foundation ASF under one or more contributor license agreements",
        ),
        (NOTICE, f"under (the )?APACHE (software )?(licen[cs]e )?{_VERSION}2"),
        (LINK, "APACHE org licenses license 2 0"),
        (LINK, "(opensource org|choosealicense com) licenses? APACHE 2 0"),
        (NAME, f"APACHE (software )?(licen[cs]e|lizenz) {_VERSION}2"),
        (NAME, f"APACHE {_VERSION}2 (0 )?licen[cs]ed?"),
        (NAME, f"licen(se|ce|cia) APACHE {_VERSION}2"),
    ],
    "apache-1.1": [
        (TAG, f"{_SPDX} APACHE 1 1"),
        (NAME, f"APACHE (software )?licen[cs]e {_VERSION}1 1"),
    ],
    "bsd-4-clause": [
        (TAG, f"{_SPDX} BSD 4 clause"),
        (
            TEXT,
            "all ADVERTISING materials MENTIONING features or use of this software must display",
        ),
        (NAME, "(4|four) clause BSD"),
        (NAME, "BSD (4|four) clause"),
    ],
    "bsd-3-clause": [
        (TAG, f"{_SPDX} BSD 3 clause"),
        (
            TEXT,
            "nor the names of (its|the|their) contributors may be used to ENDORSE or promote products",
        ),
        (LINK, "OPENSOURCE org licenses? BSD 3 clause"),
        (NAME, "(3|three) clause BSD (style )?licen[cs]e"),
        (NAME, "BSD (3|three) clause"),
        (NAME, "(new|modified|revised) BSD licen[cs]e"),
    ],
    "bsd-2-clause": [
        (TAG, f"{_SPDX} BSD 2 clause"),
        (LINK, "OPENSOURCE org licenses? BSD 2 clause"),
        (NAME, "(2|two) clause BSD (style )?licen[cs]e"),
        (NAME, "BSD (2|two) clause"),
        (NAME, "simplified BSD licen[cs]e"),
        (NAME, "FREEBSD licen[cs]e"),
    ],
    "0bsd": [
        (TAG, f"{_SPDX} 0BSD"),
        (NAME, "BSD zero clause"),
        (NAME, "zero clause BSD licen[cs]e"),
    ],
    "bsd": [
        (
            TEXT,
            "REDISTRIBUTION and use in source and BINARY forms with or without modification are permitted",
        ),
        (NOTICE, "(under|governed by) (a|the) BSD (style )?licen[cs]e"),
        (NAME, "BSD (style )?licen[cs]ed?"),
    ],
    "isc": [
        (TAG, f"{_SPDX} ISC"),
        (
            TEXT,
            "distribute this software for any purpose with or without FEE is HEREBY granted provided that",
        ),
        (LINK, "OPENSOURCE org licenses? ISC"),
        (NAME, "ISC licen[cs]ed?"),
    ],
    "zlib": [
        (TAG, f"{_SPDX} ZLIB"),
        (
            TEXT,
            "the origin of this software must not be MISREPRESENTED you must not claim",
        ),
        (NAME, "ZLIB (libpng )?licen[cs]e"),
    ],
    "boost-1": [
        (TAG, f"{_SPDX} BSL 1 0"),
        (
            TEXT,
            "permission is HEREBY granted free of CHARGE to any person or organization obtaining a copy",
        ),
        (LINK, "BOOST org license 1 0"),
        (NAME, "BOOST software licen[cs]e"),
    ],
    "ncsa": [
        (TAG, f"{_SPDX} NCSA"),
        (NAME, "NCSA (open source )?licen[cs]e"),
    ],
    "postgresql": [
        (TAG, f"{_SPDX} POSTGRESQL"),
        (NAME, "POSTGRESQL licen[cs]e"),
    ],
    "python-2": [
        (TAG, f"{_SPDX} (python|psf) 2 0"),
        (NAME, "PYTHON software FOUNDATION licen[cs]e"),
        (NAME, "PSF licen[cs]e"),
    ],
    "php-3": [
        (TAG, f"{_SPDX} PHP 3 01?"),
        (NOTICE, "subject to version 3 01? of the PHP license"),
    ],
    "ruby": [
        (TAG, f"{_SPDX} RUBY"),
        (NOTICE, "under the same terms as RUBY"),
    ],
    "openssl": [
        (TEXT, "developed by the OPENSSL project for use in the openssl toolkit"),
        (NAME, "OPENSSL licen[cs]e"),
    ],
    "artistic-2": [
        (TAG, f"{_SPDX} ARTISTIC 2 0"),
        (NAME, f"ARTISTIC licen[cs]e {_VERSION}2"),
    ],
    "artistic-1": [
        (TAG, f"{_SPDX} ARTISTIC 1 0"),
        (NOTICE, "under the same terms as PERL (5 )?itself"),
        (NAME, f"ARTISTIC licen[cs]e {_VERSION}1"),
    ],
    "afl": [
        (TAG, rf"{_SPDX} AFL \d \d"),
        (NAME, "ACADEMIC free licen[cs]e"),
    ],
    "upl-1": [
        (TAG, f"{_SPDX} UPL 1 0"),
        (NAME, "universal PERMISSIVE licen[cs]e"),
    ],
    "blueoak-1": [
        (TAG, f"{_SPDX} BLUEOAK 1 0 0"),
        (NAME, "blue OAK model licen[cs]e"),
    ],
    "ms-pl": [
        (TAG, f"{_SPDX} ms pl"),
        (NAME, "MICROSOFT public licen[cs]e"),
    ],
    "mulan-psl-2": [
        (TAG, f"{_SPDX} MULANPSL 2 0"),
        (NAME, f"MULAN (psl|permissive software licen[cs]e) {_VERSION}2"),
    ],
    "w3c": [
        (
            NAME,
            "W3C (software and document|software|document) (notice and )?licen[cs]e",
        ),
    ],
    "unicode": [
        (NAME, "UNICODE (inc )?licen[cs]e (agreement|v3)"),
    ],
    # Copyleft software licenses
    "agpl-3": [
        (TAG, f"{_SPDX} AGPL 3 0{_LATER}"),
        (TEXT, "remote network INTERACTION use with the GNU general public license"),
        (NOTICE, f"AFFERO general public licen[cs]e {_GRANT} 3"),
        (LINK, "GNU org licenses AGPL"),
        (NAME, f"(gnu )?AFFERO (general public licen[cs]e|gpl)( {_VERSION}3)?"),
        (NAME, f"(gnu )?AGPL {_VERSION}3"),
        (NAME, "AGPLV3"),
    ],
    "lgpl-3": [
        (TAG, f"{_SPDX} LGPL 3 0{_LATER}"),
        (
            TEXT,
            "this version of the GNU LESSER general public license incorporates the terms and conditions",
        ),
        (NOTICE, f"(gnu )?LESSER general public licen[cs]e {_GRANT} 3"),
        (LINK, "GNU org licenses LGPL 3"),
        (NAME, f"(gnu )?LESSER general public licen[cs]e (lgpl )?{_VERSION}3"),
        (NAME, f"(gnu )?LGPL {_VERSION}3"),
        (NAME, "LGPLV3"),
    ],
    "lgpl-2.1": [
        (TAG, f"{_SPDX} LGPL 2 1{_LATER}"),
        (NOTICE, f"(gnu )?LESSER general public licen[cs]e {_GRANT} 2 1"),
        (LINK, "GNU org licenses (old licenses )?LGPL 2 1"),
        (NAME, f"(gnu )?LESSER general public licen[cs]e (lgpl )?{_VERSION}2 1"),
        (NAME, f"(gnu )?LGPL {_VERSION}2 1"),
        (NAME, "LGPLV2 1"),
    ],
    "lgpl-2": [
        (TAG, f"{_SPDX} LGPL 2 0{_LATER}"),
        (NOTICE, f"GNU library general public licen[cs]e {_GRANT} 2"),
        (NAME, f"GNU library general public licen[cs]e( {_VERSION}2)?"),
    ],
    "lgpl": [
        (LINK, "GNU org (licenses|copyleft) (lgpl|lesser)"),
        (NAME, "(gnu )?LESSER general public licen[cs]e"),
        (NAME, "GNU LGPL"),
        (NAME, "LGPL licen[cs]ed?"),
    ],
    "gpl-3": [
        (TAG, f"{_SPDX} GPL 3 0{_LATER}"),
        (
            TEXT,
            "the GNU general public license is a free COPYLEFT license for software and other kinds of works",
        ),
        (NOTICE, f"GNU general public licen[cs]e {_GRANT} 3"),
        (NOTICE, "version 3 of the GNU general public licen[cs]e"),
        (LINK, "GNU org licenses GPL 3"),
        (NAME, f"GNU general public licen[cs]e (gpl )?{_VERSION}3"),
        (NAME, f"(gnu )?GPL (licen[cs]e )?{_VERSION}3"),
        (NAME, "GPLV3"),
    ],
    "gpl-2": [
        (TAG, f"{_SPDX} GPL 2 0{_LATER}"),
        (NOTICE, f"GNU general public licen[cs]e {_GRANT} 2"),
        (NOTICE, "version 2 of the GNU general public licen[cs]e"),
        (LINK, "GNU org licenses (old licenses )?GPL 2"),
        (NAME, f"GNU general public licen[cs]e (gpl )?{_VERSION}2"),
        (NAME, f"(gnu )?GPL (licen[cs]e )?{_VERSION}2"),
        (NAME, "GPLV2"),
    ],
    "gpl": [
        (LINK, "GNU org (licenses|copyleft) GPL"),
        (NAME, "GNU (general )?public licen[cs]e"),
        (NAME, "GNU GPL"),
        (NAME, "GPL licen[cs]ed?"),
        (NAME, "(licence publique générale|licencia pública general( de)?) GNU"),
    ],
    "mpl-2": [
        (TAG, f"{_SPDX} MPL 2 0"),
        (TEXT, "if a copy of the MPL was not distributed with this file"),
        (LINK, "MOZILLA org (en us )?MPL 2 0"),
        (NAME, f"MOZILLA public licen[cs]e {_VERSION}2"),
        (NAME, f"MPL {_VERSION}2 0"),
    ],
    "mpl-1.1": [
        (TAG, f"{_SPDX} MPL 1 1"),
        (NAME, f"MOZILLA public licen[cs]e {_VERSION}1 1"),
        (NAME, f"MPL {_VERSION}1 1"),
    ],
    "mpl": [
        (NAME, "MOZILLA public licen[cs]e"),
    ],
    "epl-2": [
        (TAG, f"{_SPDX} EPL 2 0"),
        (LINK, "ECLIPSE org legal EPL (2 0|v20)"),
        (NAME, f"ECLIPSE public licen[cs]e {_VERSION}2"),
    ],
    "epl-1": [
        (TAG, f"{_SPDX} EPL 1 0"),
        (LINK, "ECLIPSE org legal EPL v10"),
        (NAME, f"ECLIPSE public licen[cs]e {_VERSION}1"),
    ],
    "epl": [
        (NAME, "ECLIPSE public licen[cs]e"),
    ],
    "cddl": [
        (TAG, f"{_SPDX} CDDL 1 [01]"),
        (NOTICE, "CDDL header start"),
        (NAME, "common development and DISTRIBUTION licen[cs]e"),
    ],
    "eupl": [
        (TAG, f"{_SPDX} EUPL 1 [012]"),
        (NOTICE, "licen[cs]ed under the EUPL"),
        (NAME, "EUROPEAN UNION public licen[cs]e"),
    ],
    "cecill": [
        (TAG, f"{_SPDX} CECILL"),
        (NAME, "CECILL ([bc] )?licen[cs]e"),
        (NAME, "licence CECILL"),
    ],
    "osl": [
        (TAG, rf"{_SPDX} OSL \d \d"),
        (NAME, rf"OPEN SOFTWARE licen[cs]e {_VERSION}\d"),
    ],
    "ms-rl": [
        (TAG, f"{_SPDX} ms rl"),
        (NAME, "MICROSOFT RECIPROCAL licen[cs]e"),
    ],
    # Licenses with field-of-use restrictions
    "sspl-1": [
        (TAG, f"{_SPDX} SSPL 1 0"),
        (NAME, "SERVER SIDE public licen[cs]e"),
    ],
    "busl-1.1": [
        (TAG, f"{_SPDX} BUSL 1 1"),
        (NAME, "BUSINESS SOURCE licen[cs]e"),
    ],
    "elastic-2": [
        (TAG, f"{_SPDX} ELASTIC 2 0"),
        (NAME, f"ELASTIC licen[cs]e {_VERSION}2"),
    ],
    "commons-clause": [
        (NAME, "COMMONS CLAUSE license condition"),
    ],
    "polyform": [
        (LINK, "POLYFORMPROJECT org licenses"),
        (
            NAME,
            "POLYFORM (noncommercial|shield|small business|strict|perimeter) licen[cs]e",
        ),
    ],
    "json": [
        (TEXT, "the SOFTWARE shall be used for good not EVIL"),
    ],
    "openrail": [
        (NAME, "OPENRAIL"),
        (NAME, "open RAIL m licen[cs]e"),
    ],
    # Licenses for text, media, fonts and data
    "cc-by-nc-sa": [
        (TAG, f"{_SPDX} CC by NC sa"),
        (LINK, f"{_CC_LINK} by nc sa"),
        (NAME, f"{_CC}ATTRIBUTION {_NC} {_SA}"),
        (NAME, "CC by NC sa"),
        (NAME, "NAMENSNENNUNG nicht kommerziell weitergabe unter gleichen bedingungen"),
    ],
    "cc-by-nc-nd": [
        (TAG, f"{_SPDX} CC by NC nd"),
        (LINK, f"{_CC_LINK} by nc nd"),
        (NAME, f"{_CC}ATTRIBUTION {_NC} {_ND}"),
        (NAME, "CC by NC nd"),
        (NAME, "NAMENSNENNUNG nicht kommerziell keine bearbeitung(en)?"),
    ],
    "cc-by-nc": [
        (TAG, f"{_SPDX} CC by NC"),
        (LINK, f"{_CC_LINK} by nc"),
        (NAME, f"{_CC}ATTRIBUTION {_NC}"),
        (NAME, "CC by NC"),
        (NAME, "NAMENSNENNUNG nicht kommerziell"),
        (NAME, "ATTRIBUTION pas d(’| )utilisation COMMERCIALE"),
        (NAME, "(atribución|reconocimiento) NOCOMERCIAL"),
    ],
    "cc-by-sa": [
        (TAG, f"{_SPDX} CC by sa"),
        (LINK, f"{_CC_LINK} by sa"),
        (NAME, f"{_CC}ATTRIBUTION {_SA}"),
        (NAME, "CC by SA"),
        (NAME, "NAMENSNENNUNG weitergabe unter gleichen bedingungen"),
        (NAME, "ATTRIBUTION PARTAGE dans les mêmes conditions"),
        (NAME, "(atribución|reconocimiento) COMPARTIRIGUAL"),
    ],
    "cc-by-nd": [
        (TAG, f"{_SPDX} CC by nd"),
        (LINK, f"{_CC_LINK} by nd"),
        (NAME, f"{_CC}ATTRIBUTION {_ND}"),
        (NAME, "CC by ND"),
        (NAME, "NAMENSNENNUNG keine bearbeitung(en)?"),
    ],
    "cc-by": [
        (TAG, rf"{_SPDX} CC by \d"),
        (LINK, rf"{_CC_LINK} by \d"),
        (NAME, f"{_CC}ATTRIBUTION"),
        (NAME, r"CC by (\d \d|licen[cs]e)"),
    ],
    "gfdl": [
        (TAG, f"{_SPDX} GFDL 1 [123]"),
        (
            TEXT,
            "with no INVARIANT sections no front cover texts and no back cover texts",
        ),
        (LINK, "GNU org (licenses|copyleft) FDL"),
        (NAME, "GNU free DOCUMENTATION licen[cs]e"),
    ],
    "ofl": [
        (TAG, f"{_SPDX} OFL 1 [01]"),
        (LINK, "scripts SIL org OFL"),
        (NAME, "open FONT licen[cs]e"),
    ],
    "lppl": [
        (TAG, f"{_SPDX} LPPL"),
        (NAME, "LATEX project public licen[cs]e"),
    ],
    "odbl": [
        (TAG, f"{_SPDX} ODBL 1 0"),
        (LINK, "OPENDATACOMMONS org licenses odbl"),
        (NAME, "open DATABASE licen[cs]e"),
    ],
    "odc-by": [
        (LINK, "OPENDATACOMMONS org licenses by"),
        (NAME, "open data COMMONS ATTRIBUTION licen[cs]e"),
    ],
    "cdla": [
        (TAG, f"{_SPDX} CDLA (permissive|sharing)"),
        (NAME, "COMMUNITY data licen[cs]e AGREEMENT"),
    ],
    "ogl": [
        (TAG, f"{_SPDX} OGL (uk|canada)"),
        (NAME, "open GOVERNMENT LICENCE"),
    ],
    # Waivers
    "cc0": [
        (TAG, f"{_SPDX} CC0 1 0"),
        (TEXT, "has WAIVED all copyright and related or neighbou?ring rights"),
        (NOTICE, "under (the |a )?CC0"),
        (LINK, "CREATIVECOMMONS org publicdomain zero"),
        (NAME, "CC0 (1 0|licen[cs]e|public domain dedication)"),
        (NAME, "creative COMMONS zero"),
    ],
    "unlicense": [
        (TAG, f"{_SPDX} UNLICENSE"),
        (
            TEXT,
            "this is free and UNENCUMBERED software released into the public domain",
        ),
        (LINK, "UNLICENSE org"),
        (NAME, "the UNLICENSE"),
    ],
    "wtfpl": [
        (NAME, "WTFPL"),
    ],
    "pddl": [
        (NAME, "open data COMMONS public domain DEDICATION and licen[cs]e"),
    ],
    "public-domain": [
        (NOTICE, "(released|placed|dedicated) (in|into|to) the public DOMAIN"),
        (NOTICE, "this (work|file|text|code|software|image) is in the public DOMAIN"),
        (LINK, "CREATIVECOMMONS org publicdomain mark"),
    ],
    # Reservations of rights
    "proprietary": [
        (NOTICE, "PROPRIETARY and CONFIDENTIAL"),
        (NOTICE, "CONFIDENTIAL and PROPRIETARY"),
        (
            NOTICE,
            r"unauthori[sz]ed (copying|reproduction|distribution) (\w+ ){0,10}?is (strictly )?PROHIBITED",
        ),
        (NAME, "end USER licen[cs]e AGREEMENT"),
    ],
    "no-text-mining": [
        (NOTICE, "rights (are )?RESERVED including (those )?for text and data MINING"),
        (
            NOTICE,
            "(may|must) not be used (for the purpose of|for|in) TRAINING (of )?(artificial intelligence|ai)",
        ),
    ],
    "all-rights-reserved": [
        (NOTICE, r"no part of this \w+ may be REPRODUCED"),
        (NAME, "all rights RESERVED"),
        (NAME, "alle rechte VORBEHALTEN"),
        (NAME, "TOUS DROITS réservés"),
        (NAME, "todos los derechos RESERVADOS"),
    ],
}

RULES = tuple(
    Rule(label, *signature)
    for label, signatures in _SIGNATURES.items()
    for signature in signatures
)
