"""Signatures of licences: how their names are written, and the phrases that apply them to a work.

Signatures match texts in lower case whose words are joined by single spaces,
so ``version 2.0`` reads ``version 2 0``.
"""

from __future__ import annotations

_V = " (?:(?:version|ver|v) ?)?"
_LATER = "(?: only| or(?: at your option)? (?:any )?(?:later|newer)(?: version)?)?"

#: Label, a word that every text with the licence contains, and the names of the licence.
NAMES: tuple[tuple[str, str, str], ...] = (
    ("mit", "mit", "mit(?: open source)? licen[cs]e"),
    ("mit", "expat", "expat licen[cs]e"),
    ("mit-0", "mit", "mit no attribution(?: licen[cs]e)?"),
    ("x11", "x11", "x11 licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("icu", "icu", "icu licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", "libpng licen[cs]e"),
    ("curl", "curl", "curl licen[cs]e"),
    ("apache-1", "apache", f"apache(?: software)? licen[cs]e{_V}1(?: [01])?"),
    ("apache-2", "apache", f"apache(?: software)?(?: licen[cs]e)?{_V}2(?: 0)?(?: licen[cs]e)?"),
    ("apache", "apache", "apache(?: software)? licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)(?: licen[cs]e)?"),
    ("bsd-2-clause", "freebsd", "freebsd(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)(?: licen[cs]e)?"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause|0 clause bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e"),
    ("bsd", "berkeley", "berkeley software distribution licen[cs]e"),
    ("gpl-1", "gnu", f"gnu general public licen[cs]e{_V}1(?: 0)?{_LATER}"),
    ("gpl-2", "gnu", f"gnu general public licen[cs]e{_V}2(?: 0)?{_LATER}"),
    ("gpl-3", "gnu", f"gnu general public licen[cs]e{_V}3(?: 0)?{_LATER}"),
    ("gpl-2", "gpl", f"(?:gnu )?gpl{_V}2(?: 0)?{_LATER}"),
    ("gpl-2", "gplv2", f"(?:gnu )?gplv2{_LATER}"),
    ("gpl-3", "gpl", f"(?:gnu )?gpl{_V}3(?: 0)?{_LATER}"),
    ("gpl-3", "gplv3", f"(?:gnu )?gplv3{_LATER}"),
    ("gpl", "general", "(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "(?:gnu gpl|gpl licen[cs]e)"),
    ("lgpl-2", "library", f"gnu library general public licen[cs]e(?:{_V}2(?: 0)?{_LATER})?"),
    ("lgpl-2.1", "lesser", f"gnu lesser general public licen[cs]e{_V}2 1{_LATER}"),
    ("lgpl-3", "lesser", f"gnu lesser general public licen[cs]e{_V}3(?: 0)?{_LATER}"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl{_V}2 1{_LATER}"),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl{_V}3(?: 0)?{_LATER}"),
    ("lgpl-2", "lgpl", f"(?:gnu )?lgpl{_V}2(?: 0)?{_LATER}"),
    ("lgpl-2", "lgplv2", f"(?:gnu )?lgplv2(?: 0)?{_LATER}"),
    ("lgpl-2.1", "lgplv2", f"(?:gnu )?lgplv2 1{_LATER}"),
    ("lgpl-3", "lgplv3", f"(?:gnu )?lgplv3(?: 0)?{_LATER}"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "lgpl", "(?:gnu lgpl|lgpl licen[cs]e)"),
    ("agpl-3", "affero", f"(?:gnu )?affero general public licen[cs]e{_V}3(?: 0)?{_LATER}"),
    ("agpl-3", "agpl", f"(?:gnu )?agpl{_V}3(?: 0)?{_LATER}"),
    ("agpl-3", "agplv3", f"(?:gnu )?agplv3(?: 0)?{_LATER}"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("gfdl", "documentation", f"gnu free documentation licen[cs]e(?:{_V}1 [123]{_LATER})?"),
    ("mpl-1.1", "mozilla", f"mozilla public licen[cs]e{_V}1 [01]"),
    ("mpl-2", "mozilla", f"mozilla public licen[cs]e{_V}2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl-1", "eclipse", f"eclipse public licen[cs]e{_V}1(?: 0)?"),
    ("epl-2", "eclipse", f"eclipse public licen[cs]e{_V}2(?: 0)?"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e"),
    ("cddl", "cddl", f"cddl(?:{_V}1 [01])?(?: licen[cs]e)?"),
    ("cddl", "common", "common development and distribution licen[cs]e"),
    ("cpl", "common", "common public licen[cs]e"),
    ("cpal", "common", "common public attribution licen[cs]e"),
    ("ipl", "ibm", "ibm public licen[cs]e"),
    ("eupl", "union", f"european union public licen[cs]e(?:{_V}1 [012])?"),
    ("eupl", "eupl", f"eupl(?:{_V}1 [012])?"),
    ("cecill", "cecill", "cecill(?: [bc])? licen[cs]e"),
    ("osl-3", "open", f"open software licen[cs]e(?:{_V}3(?: 0)?)?"),
    ("afl-3", "academic", f"academic free licen[cs]e(?:{_V}3(?: 0)?)?"),
    ("artistic-1", "artistic", f"artistic licen[cs]e{_V}1(?: 0)?"),
    ("artistic-2", "artistic", f"artistic licen[cs]e{_V}2(?: 0)?"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("perl", "perl", "same terms as perl itself"),
    ("psf", "python", "python software foundation licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("vim", "vim", "vim licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("boost", "boost", f"boost software licen[cs]e(?:{_V}1(?: 0)?)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware licen[cs]e"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("w3c", "w3c", "w3c(?: software)?(?: notice and)? licen[cs]e"),
    ("ofl", "font", f"(?:sil )?open font licen[cs]e(?:{_V}1 [01])?"),
    ("odbl", "database", "(?:open database licen[cs]e|open data commons open database licen[cs]e)"),
    ("odc-by", "commons", "open data commons attribution licen[cs]e"),
    ("pddl", "dedication", "public domain dedication and licen[cs]e"),
    ("ogl", "government", "open government licen[cs]e(?: v?[123](?: 0)?)?"),
    ("blueoak", "oak", "blue oak model licen[cs]e"),
    ("upl", "permissive", "universal permissive licen[cs]e"),
    ("busl", "business", "business source licen[cs]e(?: 1 1)?"),
    ("sspl", "server", "server side public licen[cs]e"),
    ("elastic", "elastic", "elastic licen[cs]e(?: 2 0)?"),
    ("llama", "llama", "llama(?: [23])?(?: [123])? community licen[cs]e"),
    ("openrail", "openrail", "(?:creativeml )?openrail(?: m)?(?: licen[cs]e)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "zero", "creative commons zero(?: v?1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1234] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1234] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1234] [05])?"),
    ("cc-by", "cc", "cc by(?: [1234] [05])?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s(?: works)?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by", "creative", "creative commons attribution"),
    ("creative-commons", "creative", "creative commons licen[cs]e"),
    ("public-domain", "domain", "(?:dedicated to|released into|placed in|in) the public domain"),
    ("proprietary", "proprietary", "proprietary licen[cs]e"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|use|distribution)(?: or \\w+)*+ (?:is )?(?:strictly )?prohibited"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
)

#: A name is a grant if a phrase applies it to the work, a tag after the identifier field, else a mention.
FRAMES: tuple[tuple[int, str], ...] = (
    (
        1,
        "(?:(?:sub)?licensed|released|distributed|available|provided|published|covered|redistribute it)"
        "(?: and or modify it)? (?:under|by)(?: the(?: terms| conditions)(?: and conditions)? of)?(?: the| an?)? {name}",
    ),
    (2, "(?:spdx licen[cs]e identifier|licen[cs]e (?:type|name|is))(?: the)? {name}"),
    (3, "{name}"),
)

#: How far a detection of each priority is trusted.
SCORES = {0: 1.0, 1: 1.0, 2: 0.9, 3: 0.6}

#: Phrases that are always reported, whatever surrounds them.
BASE_RULES: tuple[tuple[str, str, str], ...] = (
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "cc", "cc by nc"),
)

#: Every text that any rule matches contains one of these.
GATE = ("licens", "licenc", " cc by ", " cc0 ", "gpl", " apache ", " bsd ", " freebsd ", " wtfpl ", " cddl ", " eupl ")
GATE += ("openrail ", "creative commons", "public domain", "rights reserved", "unauthorized", "as perl itself", "mit no attribution")


def rules() -> list[dict]:
    """All signatures in order of priority; the base phrases come first."""
    base = [{"priority": 0, "label": label, "word": word, "pattern": name} for label, word, name in BASE_RULES]
    return base + [
        {"priority": priority, "label": label, "word": word, "pattern": frame.replace("{name}", f"(?:{name})")}
        for priority, frame in FRAMES
        for label, word, name in NAMES
    ]
