"""Signatures of software, data and content licences, in order of priority.

Texts are compared as lower-case words with single blanks between them, letters and digits only,
so "Apache License, Version 2.0" reads `apache license version 2 0`. Each rule has the licence's
SPDX identifier where there is one, a word that every match contains, and a pattern.
"""

#: Passages of the licences themselves and of the notices that apply them.
TEXTS = [
    ("MIT", "granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("BSD-4-Clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("BSD-3-Clause", "endorse", r"redistribution and use in source and binary forms [a-z0-9 ]{0,900}may be used to endorse or promote products derived"),
    ("BSD-3-Clause", "endorse", r"neither the names? of [a-z0-9 ]{1,120}may be used to endorse or promote products derived from this software"),
    ("BSD-2-Clause", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("ISC", "fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("0BSD", "fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("Zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("BSL-1.0", "executable", r"machine executable object code generated by a source language processor"),
    ("Unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("WTFPL", "fuck", r"do what the fuck you want to(?: public licen[cs]e)?"),
    ("Apache-2.0", "apache", r"licen[cs]ed under the apache licen[cs]e version 2 0(?: the licen[cs]e you may not use this file except in compliance with the licen[cs]e)?"),
    ("AGPL-3.0-or-later", "affero", r"under the terms of the gnu affero general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or at your option any later version"),
    ("LGPL-3.0-or-later", "lesser", r"under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or at your option any later version"),
    ("LGPL-2.1-or-later", "lesser", r"under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 2 1 of the licen[cs]e or at your option any later version"),
    ("LGPL-2.0-or-later", "library", r"under the terms of the gnu library general public licen[cs]e as published by the free software foundation either version 2 of the licen[cs]e or at your option any later version"),
    ("GPL-3.0-or-later", "gnu", r"under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or at your option any later version"),
    ("GPL-2.0-or-later", "gnu", r"under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 2 of the licen[cs]e or at your option any later version"),
    ("GPL-3.0-only", "gnu", r"under the terms of the gnu general public licen[cs]e version 3 as published by the free software foundation"),
    ("GPL-2.0-only", "gnu", r"under the terms of the gnu general public licen[cs]e version 2 as published by the free software foundation"),
    ("MPL-2.0", "mozilla", r"subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("MPL-1.1", "mozilla", r"subject to the mozilla public licen[cs]e version 1 1"),
    ("EPL-2.0", "eclipse", r"made available under the terms of the eclipse public licen[cs]e (?:v )?2 0"),
    ("EPL-1.0", "eclipse", r"made available under the terms of the eclipse public licen[cs]e (?:v1 0|v 1 0|version 1 0)"),
    ("CC0-1.0", "waived", r"has waived all copyright and related or neighboring rights"),
    ("OFL-1.1", "font", r"this font software is licen[cs]ed under the sil open font licen[cs]e version 1 1"),
    ("GFDL-1.3-or-later", "documentation", r"under the terms of the gnu free documentation licen[cs]e version 1 3 or any later version"),
    ("GFDL-1.2-or-later", "documentation", r"under the terms of the gnu free documentation licen[cs]e version 1 2 or any later version"),
    ("PostgreSQL", "written", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("HPND", "documentation", r"permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted"),
    ("JSON", "evil", r"the software shall be used for good not evil"),
    ("Beerware", "beer", r"you can buy me a beer in return"),
    ("Sleepycat", "accompanied", r"redistributions in any form must be accompanied by information on how to obtain complete source code"),
    ("public-domain", "domain", r"(?:placed|released|dedicated|put) (?:in|into|to) the public domain"),
    ("proprietary", "confidential", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|reproduction|use|distribution) [a-z ]{0,80}(?:is )?strictly prohibited"),
    ("proprietary", "permission", r"(?:may not|must not|cannot|no part of this [a-z]{1,20} may) be (?:reproduced|copied|republished|redistributed) [a-z ]{0,80}without (?:the )?(?:prior )?(?:express )?(?:written )?permission"),
]

#: Names and short forms, the most specific of a family first.
NAMES = [
    ("CC-BY-NC-SA-4.0", "cc", r"cc by nc sa 4 0"),
    ("CC-BY-NC-SA-3.0", "cc", r"cc by nc sa 3 0"),
    ("CC-BY-NC-SA-2.5", "cc", r"cc by nc sa 2 5"),
    ("CC-BY-NC-SA-2.0", "cc", r"cc by nc sa 2 0"),
    ("CC-BY-NC-ND-4.0", "cc", r"cc by nc nd 4 0"),
    ("CC-BY-NC-ND-3.0", "cc", r"cc by nc nd 3 0"),
    ("CC-BY-NC-ND-2.5", "cc", r"cc by nc nd 2 5"),
    ("CC-BY-NC-ND-2.0", "cc", r"cc by nc nd 2 0"),
    ("CC-BY-NC-4.0", "cc", r"cc by nc 4 0"),
    ("CC-BY-NC-3.0", "cc", r"cc by nc 3 0"),
    ("CC-BY-NC-2.0", "cc", r"cc by nc 2 0"),
    ("CC-BY-SA-4.0", "cc", r"cc by sa 4 0"),
    ("CC-BY-SA-3.0", "cc", r"cc by sa 3 0"),
    ("CC-BY-SA-2.5", "cc", r"cc by sa 2 5"),
    ("CC-BY-SA-2.0", "cc", r"cc by sa 2 0"),
    ("CC-BY-ND-4.0", "cc", r"cc by nd 4 0"),
    ("CC-BY-ND-3.0", "cc", r"cc by nd 3 0"),
    ("CC-BY-ND-2.0", "cc", r"cc by nd 2 0"),
    ("CC-BY-4.0", "cc", r"cc by 4 0"),
    ("CC-BY-3.0", "cc", r"cc by 3 0"),
    ("CC-BY-2.5", "cc", r"cc by 2 5"),
    ("CC-BY-2.0", "cc", r"cc by 2 0"),
    ("CC0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("CC-BY-NC-SA-4.0", "commons", r"creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: licen[cs]e)?"),
    ("CC-BY-NC-SA-3.0", "commons", r"creative commons attribution non ?commercial share ?alike 3 0(?: unported)?(?: licen[cs]e)?"),
    ("CC-BY-NC-ND-4.0", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)? 4 0(?: international)?(?: licen[cs]e)?"),
    ("CC-BY-NC-ND-3.0", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)? 3 0(?: unported)?(?: licen[cs]e)?"),
    ("CC-BY-NC-4.0", "commons", r"creative commons attribution non ?commercial 4 0(?: international)?(?: licen[cs]e)?"),
    ("CC-BY-NC-3.0", "commons", r"creative commons attribution non ?commercial 3 0(?: unported)?(?: licen[cs]e)?"),
    ("CC-BY-SA-4.0", "commons", r"creative commons attribution share ?alike 4 0(?: international)?(?: licen[cs]e)?"),
    ("CC-BY-SA-3.0", "commons", r"creative commons attribution share ?alike 3 0(?: unported)?(?: licen[cs]e)?"),
    ("CC-BY-ND-4.0", "commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)? 4 0(?: international)?(?: licen[cs]e)?"),
    ("CC-BY-4.0", "commons", r"creative commons attribution 4 0(?: international)?(?: licen[cs]e)?"),
    ("CC-BY-3.0", "commons", r"creative commons attribution 3 0(?: unported)?(?: licen[cs]e)?"),
    ("CC0-1.0", "commons", r"creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?(?: licen[cs]e)?"),
    ("CC-BY-NC-SA", "commons", r"creative commons attribution non ?commercial share ?alike"),
    ("CC-BY-NC-ND", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("CC-BY-NC", "commons", r"creative commons attribution non ?commercial"),
    ("CC-BY-SA", "commons", r"creative commons attribution share ?alike"),
    ("CC-BY-ND", "commons", r"creative commons attribution no ?deriv(?:ative)?s?"),
    ("CC-BY", "commons", r"creative commons attribution"),
    ("CC-BY-NC-SA", "cc", r"cc by nc sa"),
    ("CC-BY-NC-ND", "cc", r"cc by nc nd"),
    ("CC-BY-NC", "cc", r"cc by nc"),
    ("CC-BY-SA", "cc", r"cc by sa"),
    ("CC-BY-ND", "cc", r"cc by nd"),
    ("CC", "commons", r"creative commons(?: licen[cs]e)?"),
    ("AGPL-3.0-or-later", "affero", r"(?:gnu )?affero general public licen[cs]e(?: version| v)? ?3(?: 0)? or (?:any )?later(?: version)?"),
    ("AGPL-3.0-only", "affero", r"(?:gnu )?affero general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("AGPL-1.0-only", "affero", r"(?:gnu )?affero general public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("AGPL", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("AGPL-3.0-only", "agplv3", r"agplv3"),
    ("AGPL-3.0-only", "agpl", r"agpl (?:version |v ?)?3(?: 0)?"),
    ("AGPL", "agpl", r"agpl"),
    ("LGPL-3.0-or-later", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?3(?: 0)? or (?:any )?later(?: version)?"),
    ("LGPL-3.0-only", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("LGPL-2.1-or-later", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?2 1 or (?:any )?later(?: version)?"),
    ("LGPL-2.1-only", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?2 1"),
    ("LGPL-2.0-only", "library", r"(?:gnu )?library general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("LGPL", "lesser", r"(?:gnu )?lesser general public licen[cs]e"),
    ("LGPL", "library", r"gnu library general public licen[cs]e"),
    ("LGPL-3.0-only", "lgplv3", r"lgplv3"),
    ("LGPL-2.1-only", "lgplv2", r"lgplv2(?: 1)?"),
    ("LGPL-3.0-only", "lgpl", r"lgpl (?:version |v ?)?3(?: 0)?"),
    ("LGPL-2.1-only", "lgpl", r"lgpl (?:version |v ?)?2 1"),
    ("LGPL", "lgpl", r"lgpl"),
    ("GPL-3.0-or-later", "general", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?3(?: 0)? or (?:any )?later(?: version)?"),
    ("GPL-2.0-or-later", "general", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?2(?: 0)? or (?:any )?later(?: version)?"),
    ("GPL-3.0-only", "general", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("GPL-2.0-only", "general", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("GPL-1.0-only", "general", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("GPL-3.0-only", "gplv3", r"gplv3"),
    ("GPL-2.0-only", "gplv2", r"gplv2"),
    ("GPL-3.0-or-later", "gpl", r"gpl (?:version |v ?)?3(?: 0)? or (?:any )?later(?: version)?"),
    ("GPL-2.0-or-later", "gpl", r"gpl (?:version |v ?)?2(?: 0)? or (?:any )?later(?: version)?"),
    ("GPL-3.0-only", "gpl", r"(?:gnu )?gpl (?:version |v ?)?3(?: 0)?"),
    ("GPL-2.0-only", "gpl", r"(?:gnu )?gpl (?:version |v ?)?2(?: 0)?"),
    ("GPL", "gpl", r"(?:gnu )?gpl"),
    ("GFDL-1.3-only", "documentation", r"(?:gnu )?free documentation licen[cs]e(?: version| v)? ?1 3"),
    ("GFDL-1.2-only", "documentation", r"(?:gnu )?free documentation licen[cs]e(?: version| v)? ?1 2"),
    ("GFDL", "documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("Apache-2.0", "apache", r"apache (?:software )?licen[cs]e(?: version)? v?2(?: 0)?"),
    ("Apache-1.1", "apache", r"apache (?:software )?licen[cs]e(?: version)? v?1 1"),
    ("Apache-1.0", "apache", r"apache (?:software )?licen[cs]e(?: version)? v?1 0"),
    ("Apache-2.0", "apache", r"apache v?2(?: 0)?(?: licen[cs]ed?)?"),
    ("Apache", "apache", r"apache (?:software )?licen[cs]ed?"),
    ("MIT-0", "mit", r"mit no attribution(?: licen[cs]e)?"),
    ("MIT", "mit", r"(?:the )?mit (?:licen[cs]ed?|style licen[cs]e)"),
    ("MIT", "mit", r"(?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of the )?mit"),
    ("MIT", "expat", r"expat licen[cs]e"),
    ("BSD-4-Clause", "bsd", r"(?:original|4 clause|four clause) bsd(?: licen[cs]e)?"),
    ("BSD-3-Clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?"),
    ("BSD-2-Clause", "bsd", r"(?:simplified|2 clause|two clause|freebsd) bsd(?: licen[cs]e)?"),
    ("0BSD", "bsd", r"(?:0 clause|zero clause) bsd(?: licen[cs]e)?"),
    ("BSD-4-Clause", "bsd", r"bsd 4 clause(?: licen[cs]e)?"),
    ("BSD-3-Clause", "bsd", r"bsd 3 clause(?: licen[cs]e)?"),
    ("BSD-2-Clause", "bsd", r"bsd 2 clause(?: licen[cs]e)?"),
    ("BSD", "bsd", r"bsd (?:style )?licen[cs]ed?"),
    ("MPL-2.0", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("MPL-1.1", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?1 1"),
    ("MPL-1.0", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?1 0"),
    ("MPL", "mozilla", r"mozilla public licen[cs]e"),
    ("MPL-2.0", "mpl", r"mpl v?2(?: 0)?"),
    ("EPL-2.0", "eclipse", r"eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("EPL-1.0", "eclipse", r"eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("EPL", "eclipse", r"eclipse public licen[cs]e"),
    ("CDDL-1.1", "distribution", r"common development and distribution licen[cs]e(?: version| v)? ?1 1"),
    ("CDDL-1.0", "distribution", r"common development and distribution licen[cs]e(?:(?: version| v)? ?1 0)?"),
    ("CDDL", "cddl", r"cddl"),
    ("CPL-1.0", "common", r"common public licen[cs]e(?:(?: version| v)? ?1 0)?"),
    ("IPL-1.0", "ibm", r"ibm public licen[cs]e(?:(?: version| v)? ?1 0)?"),
    ("EUPL-1.2", "european", r"european union public licen[cs]e(?: version| v)? ?1 2"),
    ("EUPL-1.1", "european", r"european union public licen[cs]e(?: version| v)? ?1 1"),
    ("EUPL", "european", r"european union public licen[cs]e"),
    ("Artistic-2.0", "artistic", r"artistic licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("Artistic-1.0", "artistic", r"artistic licen[cs]e(?:(?: version| v)? ?1 0)?"),
    ("BSL-1.0", "boost", r"boost software licen[cs]e(?:(?: version| v)? ?1 0)?"),
    ("BUSL-1.1", "business", r"business source licen[cs]e(?:(?: version| v)? ?1 1)?"),
    ("SSPL-1.0", "server", r"server side public licen[cs]e(?:(?: version| v)? ?1)?"),
    ("Elastic-2.0", "elastic", r"elastic licen[cs]e(?:(?: version| v)? ?2(?: 0)?)?"),
    ("PolyForm-Noncommercial-1.0.0", "polyform", r"polyform noncommercial licen[cs]e(?: 1 0 0)?"),
    ("ISC", "isc", r"isc licen[cs]ed?"),
    ("Zlib", "zlib", r"zlib (?:libpng )?licen[cs]e"),
    ("Libpng", "libpng", r"libpng licen[cs]e"),
    ("OpenSSL", "openssl", r"openssl licen[cs]e"),
    ("PSF-2.0", "python", r"python software foundation licen[cs]e(?:(?: version| v)? ?2)?"),
    ("PHP-3.01", "php", r"php licen[cs]e(?:(?: version| v)? ?3 01)?"),
    ("Ruby", "ruby", r"ruby licen[cs]e"),
    ("Vim", "vim", r"vim licen[cs]e"),
    ("W3C", "w3c", r"w3c software (?:notice and )?licen[cs]e"),
    ("OFL-1.1", "font", r"(?:sil )?open font licen[cs]e(?:(?: version| v)? ?1 1)?"),
    ("ODbL-1.0", "database", r"open database licen[cs]e(?:(?: version| v)? ?1 0)?"),
    ("ODC-By-1.0", "commons", r"open data commons attribution licen[cs]e(?:(?: version| v)? ?1 0)?"),
    ("PDDL-1.0", "commons", r"open data commons public domain dedication(?: and licen[cs]e)?"),
    ("OGL-UK-3.0", "government", r"open government licen[cs]e(?:(?: version| v)? ?3 0)?"),
    ("Unlicense", "unlicense", r"(?:the )?unlicense"),
    ("WTFPL", "wtfpl", r"wtfpl"),
    ("MS-PL", "microsoft", r"microsoft public licen[cs]e"),
    ("MS-RL", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("OpenRAIL", "rail", r"open rail(?: m)?"),
    ("OpenRAIL", "openrail", r"openrail(?: m)?"),
    ("CECILL-2.1", "cecill", r"cecill(?: 2 1)?"),
    ("public-domain", "domain", r"public domain"),
]

#: Bare rights notices, which name no licence.
NOTICES = [
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?"),
    ("licensed", "licensed", r"licen[cs]ed (?:under|to)"),
]
