"""Full texts and standard headers of common licences, labelled by SPDX identifier.

Texts are classified by their closest template, so similar licences must also be listed to avoid misclassification.
"""

from importlib.resources import files

_LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in (files(__package__) / "license_texts").iterdir()
    if file.name.endswith(".txt")
}

# The text after this marker only explains how to apply the licence and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _extract_section(spdx_id: str, start_marker: str, end_marker: str) -> str:
    return (
        start_marker
        + _LICENSE_TEXTS[spdx_id].partition(start_marker)[2].partition(end_marker)[0]
    )


# The AGPL has its own preamble and section 13, and shares its other terms with the GPL.
_AGPL_TEXT = f"""GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007
{_extract_section("GPL-3.0", "Copyright (C)", "Preamble")} Preamble
The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
specifically designed to ensure cooperation with the community in the case of network server software.
The licenses for most software and other practical works are designed to take away your freedom to share and change
the works. By contrast, our General Public Licenses are intended to guarantee your freedom to share and change all
versions of a program--to make sure it remains free software for all its users.
{_extract_section("GPL-3.0", "When we speak of free software", "To protect your rights")}
Developers that use our General Public Licenses protect your rights with two steps: (1) assert copyright on the
software, and (2) offer you this License which gives you legal permission to copy, distribute and/or modify the
software.
A secondary benefit of defending all users' freedom is that improvements made in alternate versions of the program,
if they receive widespread use, become available for other developers to incorporate. Many developers of free
software are heartened and encouraged by the resulting cooperation. However, in the case of software used on network
servers, this result may fail to come about. The GNU General Public License permits making a modified version and
letting the public access it on a server without ever releasing its source code to the public.
The GNU Affero General Public License is designed specifically to ensure that, in such cases, the modified source
code becomes available to the community. It requires the operator of a network server to provide the source code of
the modified version running there to the users of that server. Therefore, public use of a modified version, on a
publicly accessible server, gives the public access to the source code of the modified version.
An older license, called the Affero General Public License and published by Affero, was designed to accomplish
similar goals. This is a different license, not a version of the Affero GPL, but Affero has released a new version
of the Affero GPL which permits relicensing under this license.
{_extract_section("GPL-3.0", "The precise terms", "13. Use with").replace("GNU General", "GNU Affero General")}
13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by
version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a
work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the
resulting work. The terms of this License will continue to apply to the part which is the covered work, but the work
with which it is combined will remain governed by version 3 of the GNU General Public License.
{_extract_section("GPL-3.0", "14. Revised Versions", _END_OF_TERMS).replace("GNU General", "GNU Affero General")}"""

# These variants share nearly all their terms with CC BY and are distinguished by title.
_CREATIVE_COMMONS = {
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0",
    "CC-BY-NC-4.0": "Attribution-NonCommercial 4.0",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives 4.0",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike 4.0",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives 4.0",
}

_APACHE_TERMS = """under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_ASF_HEADER = f"""Licensed to the Apache Software Foundation (ASF) under one or more contributor license
agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership.
The ASF licenses this file to You {_APACHE_TERMS}"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the
{name} {grant}. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this {work}; if not, {source}."""
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_GRANTS = (
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later "
    "version",
    "version {} as published by the Free Software Foundation",
)
_GNU_SOURCES = (
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
)

# Generate every header variant for every licence, so that only the name and version distinguish them.
_GNU_HEADERS = [
    (
        spdx_id,
        _GNU_HEADER.format(
            work=work, name=name, grant=grant.format(version), source=source
        ),
    )
    for spdx_id, (name, version) in _GNU_LICENSES.items()
    for work in ("program", "library")
    for grant in _GNU_GRANTS
    for source in _GNU_SOURCES
]

_LICENSE_VARIANTS = {
    *_LICENSE_TEXTS.items(),
    *(
        (spdx_id, text.partition(_END_OF_TERMS)[0])
        for spdx_id, text in _LICENSE_TEXTS.items()
    ),
    # LGPL-3.0 only supplements the GPL, and the two are often distributed in one file.
    ("LGPL-3.0", _LICENSE_TEXTS["LGPL-3.0"] + _LICENSE_TEXTS["GPL-3.0"]),
    ("AGPL-3.0", _AGPL_TEXT),
    (
        "AGPL-3.0",
        _AGPL_TEXT
        + _LICENSE_TEXTS["GPL-3.0"]
        .partition(_END_OF_TERMS)[2]
        .replace("GNU General", "GNU Affero General"),
    ),
    *(
        (spdx_id, _LICENSE_TEXTS["CC-BY-4.0"].replace("Attribution 4.0", title))
        for spdx_id, title in _CREATIVE_COMMONS.items()
    ),
    ("Apache-2.0", f"Licensed {_APACHE_TERMS}"),
    ("Apache-2.0", _ASF_HEADER),
    (
        "MPL-1.1",
        _extract_section("MPL-1.1", "The contents of this file", "Alternatively"),
    ),
    ("MPL-2.0", _MOZILLA_HEADER),
    *_GNU_HEADERS,
}

# Rows of (SPDX identifier, precedence, template text). Full texts are unambiguous, so all have equal precedence.
FULL_TEXT_TEMPLATES = tuple(
    (spdx_id, 0, text) for spdx_id, text in sorted(_LICENSE_VARIANTS)
)
