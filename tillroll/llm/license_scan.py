"""Find license statements by ordered signature rules.

A rule is a regular expression with keywords and a rank. Every match of a rule contains one of
its keywords, so a rule only runs where one occurs, and texts without any keyword are skipped.
Rules know licenses by name, address and tag, and by the sentences of their texts and notices.
Detections inside a longer one are suppressed. Where several overlap in part, they are settled in
order of rank, and only those that stay suppress others.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.text import count_words, let, matches, outermost, words

# Per license: label, keywords, the ways its name is written, and its addresses. Keywords hold no
# space, as names may be wrapped over lines; only where a single blank is part of a short name
# does "_" stand for it.
LICENSES = [
    ("agpl-3.0", "affero agpl", r"(?:GNU\s+)?Affero\s+General\s+Public\s+License(?:,?\s+v(?:ersion)?\s*3(?:\.0)?)?|AGPL[- ]?v?3(?:\.0)?", r"gnu\.org/licenses/agpl(?:-3\.0)?"),
    ("lgpl-2.1", "lesser lgpl", r"(?:GNU\s+)?Lesser\s+General\s+Public\s+License,?\s+v(?:ersion)?\s*2\.1|LGPL[- ]?v?2\.1", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3.0", "lesser lgpl", r"(?:GNU\s+)?Lesser\s+General\s+Public\s+License,?\s+v(?:ersion)?\s*3(?:\.0)?|LGPL[- ]?v?3(?:\.0)?", r"gnu\.org/licenses/lgpl-3\.0"),
    ("lgpl", "lesser", r"(?:GNU\s+)?Lesser\s+General\s+Public\s+License", r"gnu\.org/licenses/lgpl"),
    ("gfdl", "documentation", r"(?:GNU\s+)?Free\s+Documentation\s+License(?:,?\s+v(?:ersion)?\s*1\.[0-3])?", r"gnu\.org/licenses/fdl"),
    ("gpl-2.0", "general gpl", r"(?:GNU\s+)?General\s+Public\s+License,?\s+v(?:ersion)?\s*2(?:\.0)?|GPL[- ]?v?2(?:\.0)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3.0", "general gpl", r"(?:GNU\s+)?General\s+Public\s+License,?\s+v(?:ersion)?\s*3(?:\.0)?|GPL[- ]?v?3(?:\.0)?", r"gnu\.org/licenses/gpl-3\.0"),
    ("gpl", "general", r"(?:GNU\s+)?General\s+Public\s+License", r"gnu\.org/licenses/gpl"),
    ("apache-2.0", "apache", r"Apache\s+(?:Software\s+)?License,?\s+(?:v(?:ersion)?\s*)?2(?:\.0)?|Apache-2\.0", r"apache\.org/licenses/LICENSE-2\.0"),
    ("apache-1.1", "apache", r"Apache\s+(?:Software\s+)?License,?\s+(?:v(?:ersion)?\s*)?1\.1|Apache-1\.1", r"apache\.org/licenses/LICENSE-1\.1"),
    ("apache", "apache", r"Apache\s+(?:Software\s+)?License", r"apache\.org/licenses"),
    ("mit-0", "attribution", r"MIT\s+No\s+Attribution(?:\s+License)?", r"opensource\.org/licenses/MIT-0"),
    ("mit", "mit expat", r"(?:MIT|Expat)\s+License", r"opensource\.org/licenses?/MIT"),
    ("bsd-2-clause", "bsd", r"(?:BSD\s+2-Clause|2-Clause\s+BSD|Simplified\s+BSD|FreeBSD)\s+License", r"opensource\.org/licenses?/BSD-2-Clause"),
    ("bsd-3-clause", "bsd", r"(?:BSD\s+3-Clause|3-Clause\s+BSD|New\s+BSD|Modified\s+BSD)\s+License", r"opensource\.org/licenses?/BSD-3-Clause"),
    ("bsd-4-clause", "bsd", r"(?:BSD\s+4-Clause|4-Clause\s+BSD|Original\s+BSD)\s+License", r"spdx\.org/licenses/BSD-4-Clause"),
    ("0bsd", "bsd", r"(?:Zero-Clause\s+BSD|BSD\s+Zero\s+Clause)\s+License", r"opensource\.org/licenses?/0BSD"),
    ("bsd", "bsd", r"BSD(?:-style)?\s+License", r"opensource\.org/licenses?/bsd-license"),
    ("isc", "isc", r"ISC\s+License", r"opensource\.org/licenses?/ISC"),
    ("zlib", "zlib", r"zlib(?:/libpng)?\s+License", r"opensource\.org/licenses?/zlib"),
    ("mpl-1.1", "mozilla mpl", r"Mozilla\s+Public\s+License,?\s+(?:v(?:ersion)?\s*)?1\.1|MPL[- ]?1\.1", r"mozilla\.org/MPL/1\.1"),
    ("mpl-2.0", "mozilla mpl", r"Mozilla\s+Public\s+License,?\s+(?:v(?:ersion)?\s*)?2\.0|MPL[- ]?2\.0", r"mozilla\.org/(?:en-US/)?MPL/2\.0"),
    ("mpl", "mozilla", r"Mozilla\s+Public\s+License", r"mozilla\.org/MPL"),
    ("epl-1.0", "eclipse epl-", r"Eclipse\s+Public\s+License,?\s+(?:v(?:ersion)?\s*|-\s*v\s*)?1\.0|EPL-1\.0", r"eclipse\.org/legal/epl-v10"),
    ("epl-2.0", "eclipse epl-", r"Eclipse\s+Public\s+License,?\s+(?:v(?:ersion)?\s*|-\s*v\s*)?2\.0|EPL-2\.0", r"eclipse\.org/legal/epl-(?:v20|2\.0)"),
    ("edl-1.0", "eclipse", r"Eclipse\s+Distribution\s+License", r"eclipse\.org/org/documents/edl-v10"),
    ("cddl-1.0", "distribution", r"Common\s+Development\s+and\s+Distribution\s+License", r"opensource\.org/licenses?/CDDL-1\.0"),
    ("cpl-1.0", "common", r"Common\s+Public\s+License", r"opensource\.org/licenses?/cpl1"),
    ("eupl-1.2", "european", r"European\s+Union\s+Public\s+Licen[cs]e", r"joinup\.ec\.europa\.eu/[a-z/]*eupl"),
    ("artistic-2.0", "artistic", r"Artistic\s+License,?\s+(?:v(?:ersion)?\s*)?2\.0", r"opensource\.org/licenses?/Artistic-2\.0"),
    ("artistic", "artistic", r"(?:Perl\s+)?Artistic\s+License", r"dev\.perl\.org/licenses"),
    ("bsl-1.0", "boost", r"Boost\s+Software\s+License(?:,?\s+v(?:ersion)?\s*1\.0)?", r"boost\.org/LICENSE_1_0"),
    ("busl-1.1", "business", r"Business\s+Source\s+License(?:\s+1\.1)?", r"mariadb\.com/bsl11"),
    ("sspl-1.0", "server", r"Server\s+Side\s+Public\s+License", r"mongodb\.com/licensing/server-side-public-license"),
    ("elastic-2.0", "elastic", r"Elastic\s+License(?:\s+2\.0)?", r"elastic\.co/licensing/elastic-license"),
    ("psf-2.0", "python psf", r"(?:Python\s+Software\s+Foundation|PSF)\s+License", r"docs\.python\.org/[0-9./]*license"),
    ("php-3.01", "php", r"PHP\s+License(?:,?\s+v(?:ersion)?\s*3\.01)?", r"php\.net/license"),
    ("ruby", "ruby", r"Ruby(?:'s)?\s+License", r"ruby-lang\.org/[a-z/]*LICENSE"),
    ("postgresql", "postgresql", r"PostgreSQL\s+Licen[cs]e", r"postgresql\.org/about/licence"),
    ("openssl", "openssl", r"OpenSSL\s+License", r"openssl\.org/source/license"),
    ("ofl-1.1", "font", r"(?:SIL\s+)?Open\s+Font\s+License(?:,?\s+v(?:ersion)?\s*1\.1)?", r"scripts\.sil\.org/OFL"),
    ("odbl-1.0", "database", r"Open\s+(?:Data\s+Commons\s+Open\s+)?Database\s+License", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by-1.0", "commons", r"Open\s+Data\s+Commons\s+Attribution\s+License", r"opendatacommons\.org/licenses/by"),
    ("ms-pl", "microsoft", r"Microsoft\s+Public\s+License", r"opensource\.org/licenses?/MS-PL"),
    ("ms-rl", "microsoft", r"Microsoft\s+Reciprocal\s+License", r"opensource\.org/licenses?/MS-RL"),
    ("unlicense", "unlicense", r"(?:The\s+)?Unlicense", r"unlicense\.org"),
    ("wtfpl", "wtfpl", r"WTFPL", r"wtfpl\.net"),
    ("cc0-1.0", "cc0", r"CC0(?:[- ]1\.0)?(?:\s+Universal)?", r"creativecommons\.org/publicdomain/zero/1\.0"),
    ("cc-by-nc-nd", "cc-by cc_by commons", r"CC[-\s]BY-NC-ND(?:[- ][1-4]\.0)?|Creative\s+Commons\s+Attribution-NonCommercial-NoDeriv\w*", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc-sa", "cc-by cc_by commons", r"CC[-\s]BY-NC-SA(?:[- ][1-4]\.0)?|Creative\s+Commons\s+Attribution-NonCommercial-ShareAlike", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc", "cc-by cc_by commons", r"CC[-\s]BY-NC(?:[- ][1-4]\.0)?|Creative\s+Commons\s+Attribution-NonCommercial", r"creativecommons\.org/licenses/by-nc"),
    ("cc-by-nd", "cc-by cc_by commons", r"CC[-\s]BY-ND(?:[- ][1-4]\.0)?|Creative\s+Commons\s+Attribution-NoDeriv\w*", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by-sa", "cc-by cc_by commons", r"CC[-\s]BY-SA(?:[- ][1-4]\.0)?|Creative\s+Commons\s+Attribution-ShareAlike", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by", "cc-by cc_by commons", r"CC[-\s]BY(?:[- ][1-4]\.0)?|Creative\s+Commons\s+Attribution", r"creativecommons\.org/licenses/by"),
    ("public-domain", "domain", r"public\s+domain", r"creativecommons\.org/publicdomain/mark"),
    ("proprietary", "proprietary", r"proprietary\s+(?:software\s+)?licen[cs]e(?:\s+agreement)?", r"[\w.]+/eula"),
]

# Sentences of license texts and notices: label, keywords, and the words of the sentence. A blank
# stands for any white space and comment marks between two words.
SENTENCES = [
    ("mit-0", "hereby", r"Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files \(the .Software.\), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so\. THE SOFTWARE IS PROVIDED"),
    ("mit", "hereby", r"Permission is hereby granted, free of charge, to any person obtaining a copy of (?:this|the) software"),
    ("mit", "permission", r"The above copyright notice and this permission notice (?:\(including the next paragraph\) )?shall be included in all copies or substantial portions of the Software"),
    ("bsl-1.0", "hereby", r"Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsl-1.0", "machine-executable", r"unless such copies or derivative works are solely in the form of machine-executable object code generated by a source language processor"),
    ("bsd", "redistribution", r"Redistributions? and use in source and binary forms,? with or without modifications?,? (?:are|is) permitted"),
    ("bsd", "redistributions", r"Redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r"Redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse", r"Neither the names? of (?:(?!may ).){1,400}? may be used to endorse or promote products derived from this software"),
    ("bsd-3-clause", "endorse", r"The names? of (?:(?!may ).){1,400}? may not be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"All advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("0bsd", "hereby", r"Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted\. THE SOFTWARE IS PROVIDED"),
    ("isc", "hereby", r"Permission to use, copy, modify,? (?:and/or|and|or) distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby", r"Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted"),
    ("hpnd", "hereby", r"Permission to use, copy, modify,? (?:and distribute|distribute,? and sell) this software and its documentation for any purpose (?:and without fee |with or without fee )?is hereby granted"),
    ("zlib", "misrepresented", r"The origin of this software must not be misrepresented"),
    ("zlib", "plainly", r"Altered source versions must be plainly marked as such"),
    ("zlib", "arising", r"In no event will the authors? be held liable for any damages arising from the use of this software"),
    ("apache-2.0", "irrevocable", r"each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable (?:\(except as stated in this section\) )?(?:copyright|patent) license"),
    ("apache-2.0", "contributor", r"Licensed to the Apache Software Foundation \(ASF\) under one or more contributor license agreements"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the License\. You may obtain a copy of the License at https?://(?:www\.)?apache\.org/licenses/LICENSE-2\.0"),
    ("apache-1.1", "apache", r"This product includes software developed by the Apache Software Foundation"),
    ("apache-1.1", "apache", r"Products derived from this software may not be called .Apache."),
    ("agpl-3.0", "affero", r"under the terms of the GNU Affero General Public License(?: version 3)? as published by the Free Software Foundation"),
    ("agpl-3.0", "remotely", r"your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("lgpl-2.1", "lesser", r"under the terms of the GNU Lesser General Public License as published by the Free Software Foundation[;,] (?:either )?version 2\.1"),
    ("lgpl-3.0", "lesser", r"under the terms of the GNU Lesser General Public License as published by the Free Software Foundation[;,] (?:either )?version 3"),
    ("lgpl-2.0", "library", r"under the terms of the GNU Library General Public License as published by the Free Software Foundation"),
    ("lgpl-3.0", "supplemented", r"incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions"),
    ("gpl-2.0", "general", r"under the terms of the GNU General Public License as published by the Free Software Foundation[;,] (?:either )?version 2"),
    ("gpl-3.0", "general", r"under the terms of the GNU General Public License as published by the Free Software Foundation[;,] (?:either )?version 3"),
    ("gpl-2.0", "general", r"under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("gpl-2.0", "verbatim", r"You may copy and distribute verbatim copies of the Program's source code as you receive it"),
    ("gpl-3.0", "verbatim", r"You may convey verbatim copies of the Program's source code as you receive it"),
    ("gpl-3.0", "copyleft", r"The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("gpl", "redistribute", r"This (?:program|library|file) is free software[;:,] you can redistribute it and/or modify it"),
    ("gpl", "verbatim", r"Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed"),
    ("gfdl", "invariant", r"with no Invariant Sections, (?:with )?no Front-Cover Texts,? and (?:with )?no Back-Cover Texts"),
    ("mpl-1.1", "mozilla", r"The contents of this file are subject to the Mozilla Public License Version 1\.1"),
    ("mpl-2.0", "mozilla", r"This Source Code Form is subject to the terms of the Mozilla Public License, v\. 2\.0"),
    ("mpl-2.0", "incompatible", r"This Source Code Form is .Incompatible With Secondary Licenses."),
    ("epl-1.0", "eclipse", r"made available under the terms of the Eclipse Public License v1\.0 which accompanies this distribution"),
    ("epl-2.0", "eclipse", r"made available under the terms of the Eclipse Public License (?:v\. )?2\.0 which is available at"),
    ("epl-1.0", "accompanying", r"THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("cpl-1.0", "accompanying", r"THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS COMMON PUBLIC LICENSE"),
    ("cddl-1.0", "distribution", r"The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("eupl-1.2", "eupl", r"Licensed under the EUPL"),
    ("artistic-2.0", "establishes", r"This license establishes the terms under which a given free software Package may be copied, modified, distributed, and/or redistributed"),
    ("artistic", "artistic", r"The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control"),
    ("unlicense", "unencumbered", r"This is free and unencumbered software released into the public domain"),
    ("unlicense", "compile", r"Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("wtfpl", "fuck", r"You just do what the fuck you want to"),
    ("cc0-1.0", "waived dedicated", r"has (?:waived|dedicated) all copyright and related or neighboring rights"),
    ("cc0-1.0", "affirmer", r"Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives"),
    ("cc-by", "creative", r"THE WORK \(AS DEFINED BELOW\) IS PROVIDED UNDER THE TERMS OF THIS CREATIVE COMMONS PUBLIC LICENSE"),
    ("ofl-1.1", "bundled", r"Original or Modified Versions of the Font Software may be bundled, redistributed and/or sold with any software"),
    ("ofl-1.1", "font", r"This Font Software is licensed under the SIL Open Font License"),
    ("psf-2.0", "nonexclusive", r"PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce, analyze, test, perform and/or display publicly"),
    ("php-3.01", "php", r"This product includes PHP software, freely available from"),
    ("php-3.01", "php", r"This source file is subject to version 3\.01 of the PHP license"),
    ("openssl", "openssl", r"This product includes software developed by the OpenSSL Project"),
    ("ruby", "bsdl", r"You can redistribute it and/or modify it under either the terms of the 2-clause BSDL"),
    ("ruby", "ruby", r"Ruby is copyrighted free software by Yukihiro Matsumoto"),
    ("sspl-1.0", "functionality", r"If you make the functionality of the Program or a modified version available to third parties as a service, you must make the Service Source Code available"),
    ("elastic-2.0", "hosted", r"You may not provide the software to third parties as a hosted or managed service"),
    ("busl-1.1", "non-production", r"grants you the right to copy, modify, create derivative works, redistribute, and make non-production use of the Licensed Work"),
    ("ms-pl", "accept", r"This license governs use of the accompanying software\. If you use the software, you accept this license"),
    ("beerware", "beer", r"If we meet some day, and you think this stuff is worth it, you can buy me a beer"),
    ("json", "evil", r"The Software shall be used for Good, not Evil"),
    ("proprietary", "confidential", r"This (?:software|file|document) (?:contains|is) (?:the )?(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "prohibited", r"Unauthori[sz]ed copying of this (?:file|software|program),? via any medium,? is strictly prohibited"),
]
BETWEEN_WORDS = r"[\s*#/;%>|-]+"

# How a license is stated: confidence and the pattern around its name or address, surest first.
FORMS = [
    (1.0, r"(?i)SPDX-License-Identifier:\s*(?:{spdx})(?:-only|-or-later|\+)?"),
    (0.95, r"(?i)(?:licen[cs]ed|released|distributed|published|(?:made\s+)?available)\s+under\s+(?:the\s+)?"
           r"(?:terms\s+(?:of|and\s+conditions\s+of)\s+)?(?:the\s+|an?\s+)?(?:{name})"),
    (0.8, r"(?i)https?://(?:www\.)?(?:{url})[\w./-]*"),
    (0.6, r"(?i)(?<![\w-])(?:{name})(?![\w-])"),
]

# Short names: label, keywords, the name. Alone they are ordinary words, so the text must say that they license something.
SHORT_NAMES = [
    ("mit", "mit", r"MIT"),
    ("apache-2.0", "apache", r"Apache[- ]?(?:v(?:ersion)?\s*)?2(?:\.0)?"),
    ("gpl", "gpl", r"(?:GNU\s+)?GPL"),
    ("lgpl", "lgpl", r"(?:GNU\s+)?LGPL"),
    ("agpl-3.0", "agpl", r"(?:GNU\s+)?AGPL"),
    ("bsd-3-clause", "bsd", r"(?:BSD[- ]3-Clause|3-Clause\s+BSD)"),
    ("bsd-2-clause", "bsd", r"(?:BSD[- ]2-Clause|2-Clause\s+BSD)"),
    ("bsd", "bsd", r"BSD"),
]
SHORT_FORM = (r"(?i)(?:(?:licen[cs]ed|released|distributed|published|available)\s+under\s+(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?"
              r"|licen[cs]e[\"']?\s*[:=]\s*[\"']?){name}(?![\w-])|(?<![\w-]){name}[- ]licen[cs]ed(?!\w)")
# These tags name nothing else.
PLAIN_TAGS = [("bsd-3-clause", "bsd-3-clause", r"BSD-3-Clause"), ("bsd-2-clause", "bsd-2-clause", r"BSD-2-Clause")]

# Phrases counted word by word.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
PHRASE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


SENTENCE_CONFIDENCE = 0.9


@cache
def signature_rules() -> tuple[tuple[int, str, tuple[str, ...], float, str], ...]:
    """All rules in order: rank, label, keywords in lower case, confidence, pattern."""
    rules = []
    for confidence, form in FORMS:
        for label, keywords, name, url in LICENSES:
            host, _, path = url.replace("\\", "").partition("/")
            own = "spdx" if "{spdx}" in form else keywords if "{url}" not in form else path if "[" in host else host
            rules.append((label, own, confidence, form.replace("{spdx}", label.replace(".", r"\.")).replace(
                "{name}", name).replace("{url}", url)))
    rules += [(label, keywords, SENTENCE_CONFIDENCE, "(?i)" + sentence.replace(" ", BETWEEN_WORDS))
              for label, keywords, sentence in SENTENCES]
    rules += [(label, keywords, 0.85, SHORT_FORM.replace("{name}", name)) for label, keywords, name in SHORT_NAMES]
    rules += [(label, keywords, 0.7, rf"(?i)(?<![\w-]){name}(?![\w-])") for label, keywords, name in PLAIN_TAGS]
    rules.sort(key=lambda rule: -rule[2])
    return tuple((rank, label, tuple(k.replace("_", " ") for k in keywords.split()), confidence, pattern)
                 for rank, (label, keywords, confidence, pattern) in enumerate(rules))


def possible_rules(text: Column, rules: Column) -> Column:
    """Those rules of which the text holds a keyword."""
    keywords = F.array(*[F.lit(k) for k in sorted({k for _, _, own, _, _ in signature_rules() for k in own})])
    present = let(F.translate(F.lower(text), "\t\n\x0b\f\r", " " * 5), lambda low: F.filter(keywords, lambda k: F.contains(low, k)))
    return let(present, lambda p: F.when(F.size(p) > 0, F.filter(rules, lambda r: F.arrays_overlap(r["keywords"], p))).otherwise(
        F.slice(rules, 1, 0)))


def first_ranked(spans: Column) -> Column:
    """Of spans that overlap in part, in order of rank those that overlap none kept before; the others all stay.

    ``spans`` are sorted by start and none lies inside another.
    """
    def meets(a: Column, b: Column) -> Column:
        return F.coalesce((a["start"] < b["end"]) & (b["start"] < a["end"]), F.lit(False))

    def settled(s: Column) -> Column:
        met = F.transform(s, lambda x, i: F.struct((meets(F.get(s, i - 1), x) | meets(F.get(s, i + 1), x)).alias("met"), x.alias("span")))
        queue = F.array_sort(F.transform(F.filter(met, lambda x: x["met"]), lambda x: F.struct(
            x["span"]["rank"].alias("rank"), x["span"]["start"].alias("start"), x["span"].alias("span"))))
        kept = F.aggregate(F.transform(queue, lambda x: x["span"]), F.slice(s, 1, 0), lambda done, x: F.when(
            F.exists(done, lambda d: meets(d, x)), done).otherwise(F.array_append(done, x)))
        return F.array_sort(F.concat(F.transform(F.filter(met, lambda x: ~x["met"]), lambda x: x["span"]), kept))

    return let(spans, settled)


def license_detections(text: Column) -> Column:
    """License statements of a text: ``array<struct<start, end, rank, label, confidence>>`` by start.

    Null and empty texts have none.
    """
    rules = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"),
                               F.array(*[F.lit(k) for k in keywords]).alias("keywords"),
                               F.lit(confidence).alias("confidence"), F.lit(pattern).alias("pattern"))
                      for rank, label, keywords, confidence, pattern in signature_rules()])
    found = F.flatten(F.transform(possible_rules(text, rules), lambda r: F.transform(matches(text, r["pattern"]), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), r["rank"].alias("rank"), r["label"].alias("label"),
        r["confidence"].alias("confidence")))))
    kind = "array<struct<start:bigint,end:bigint,rank:int,label:string,confidence:double>>"
    return F.coalesce(first_ranked(outermost(found.cast(kind), "rank")), F.array().cast(kind))


def phrase_places(text: Column) -> Column:
    """Places of the fixed phrases: ``array<struct<at, label>>``, ``at`` counting words from 0."""

    def places(w: Column) -> Column:
        label = F.lit(None).cast("string")
        labelled = F.transform(w, lambda x, i: F.struct(i.cast("long").alias("at"), F.coalesce(label, *[
            F.when(F.array_join(F.slice(w, i + 1, len(phrase.split())), " ") == phrase, F.lit(name))
            for name, phrase in PHRASES]).alias("label")))
        return F.filter(labelled, lambda x: x["label"].isNotNull())

    found = let(words(F.translate(text, UPPER, LOWER), PHRASE_WORD), places)
    return F.when(text.rlike("(?i)license"), found).otherwise(F.array().cast("array<struct<at:bigint,label:string>>"))


def license_report(text: Column) -> Column:
    """One struct per text: word count, phrase places, detections, labels and the best confidence."""
    text = F.coalesce(text, F.lit(""))

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    def report(x: Column) -> Column:
        at = F.transform(x["places"], lambda p: p["at"])
        base, more = F.transform(x["places"], lambda p: p["label"]), F.transform(x["found"], lambda d: d["label"])
        best = F.array_max(F.transform(x["found"], lambda d: d["confidence"]))
        return F.struct(
            x["n_words"].alias("n_words"), F.size(at).cast("long").alias("n_base"),
            F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
            joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"),
            F.coalesce(best, F.when(F.size(at) > 0, 0.5).otherwise(0.0)).alias("score"), x["found"].alias("detections"))

    return let(F.struct(count_words(text, ANY_CASE_WORD).alias("n_words"), phrase_places(text).alias("places"),
                        license_detections(text).alias("found")), report)
