"""What licence notices say: names of licences, known sentences, and rules on their order."""

from __future__ import annotations

from itertools import product

#: What is dropped or unified in a licence's name, in this order; all text is lower-case words.
NAME_CUTS = [
    (r" (?:see|please|refer|read|check|found|which|that|a copy|you may|you can|https?|copyright|as found|as described|as stated|in the license|for details|for more|the licen[sc]e$|at your option$|as published by the free software foundation$)\b.*$", ""),
    (r" licen[sc]es?\b", ""),
    (r" (?:version|ver|v) ?(?=[0-9])", " "),
]


def _gnu(identifier: str, families: list[str], versions: list[str]) -> dict[str, list[str]]:
    """Names of a GNU licence, for one version only and for that version or later."""
    later = ["or later", "or later version", "or newer", "or any later version", "or (at your option) any later version", "or, at your option, any later version"]
    found = {}
    for version in versions:
        forms = [version] if version.endswith(".1") else [version, version.removesuffix(".0")]
        names = [name for family in families for form in forms for name in (
            f"{family} version {form}", f"{family}{form}", f"{family}v{form}", f"version {form} of the {family}",
            f"{family} as published by the Free Software Foundation, version {form}",
            f"{family} as published by the Free Software Foundation, version {form} of the License",
            f"{family} as published by the Free Software Foundation, either version {form} of the License",
        )]
        found[f"{identifier}-{version}-only"] = names + [f"{name} only" for name in names]
        found[f"{identifier}-{version}-or-later"] = [f"{name} {more}" for name in names for more in later]
    return found


def _creative_commons() -> dict[str, list[str]]:
    """The six Creative Commons licences in their versions, by short and by full names."""
    words = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"], "ND": ["NoDerivatives", "NoDerivs", "No Derivatives"]}
    found = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        names = [f"CC {kind}", f"Creative Commons {kind}"]
        names += [f"Creative Commons {' '.join(parts)}" for parts in product(*[words[part] for part in kind.split("-")])]
        for version, area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            found[f"CC-{kind}-{version}"] = [f"{name} {more}" for name in names for more in (version, f"{version} {area}", f"{area} {version}", f"License {version}")]
    return found


#: Names under which a statement such as "licensed under ..." may call each licence. The identifier
#: is one of them. A GNU licence without a version may be taken in any.
NAMES = {
    "MIT": ["MIT License", "MIT/X11 License", "X11/MIT License", "MIT License (MIT)", "MIT open source License", "Expat License"],
    "MIT-0": ["MIT No Attribution License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License, Version 2", "Apache Software License 2.0", "Apache Software License 2", "ASL 2.0"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License", "FreeBSD License", "BSD 2-Clause \"Simplified\" License", "two-clause BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License", "BSD 3-Clause \"New\" or \"Revised\" License", "three-clause BSD License"],
    "BSD-4-Clause": ["4-Clause BSD License", "Original BSD License"],
    "MPL-1.1": ["Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2", "MPLv2", "MPLv2.0", "MPL 2"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License 1", "EPLv1.0", "EPLv1"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License 2", "EPLv2.0", "EPLv2"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License", "Boost License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License 2"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense", "The Unlicense (Unlicense)"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License, Version 1.1"],
    "ODbL-1.0": ["Open Database License", "Open Database License 1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication", "Creative Commons Zero 1.0 Universal", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL", "GPL", "GNU Public License"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "AGPL-1.0-or-later": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
}
for _more in (
    _creative_commons(),
    _gnu("GPL", ["GNU General Public License", "GNU GPL", "GPL", "GNU Public License"], ["1.0", "2.0", "3.0"]),
    _gnu("LGPL", ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    _gnu("AGPL", ["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["1.0", "3.0"]),
):
    for _licence, _names in _more.items():
        NAMES[_licence] = NAMES.get(_licence, []) + _names
NAMES = {licence: [licence, *names] for licence, names in NAMES.items()}

#: Other sentences of notices by identifier, each in the wordings that notices have between two cuts.
SENTENCES = {
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software", "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software"],
    "apache-2-comply": ["you may not use this file except in compliance with the License"],
    "apache-2-obtain": ["You may obtain a copy of the License at"],
    "gpl-no-warranty": ["without even the implied warranty of merchantability or fitness for a particular purpose"],
    "bsd-redistribution": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission", "The names of its contributors may not be used to endorse or promote products derived from this software without specific prior written permission"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "mit-0-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "apache-2-title": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/", "Apache License Version 2.0, January 2004"],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"],
    "boost-grant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following"],
    "unlicense-release": ["This is free and unencumbered software released into the public domain"],
}
#: Licences with the sentences that state them, in order and with no other known sentence between.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-2-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("ISC", ["isc-grant"]),
    ("BSD-4-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("MIT-0", ["mit-0-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense-release"]),
]
