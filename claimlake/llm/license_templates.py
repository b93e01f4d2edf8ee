"""Default notice templates for the licence scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and the key phrases a match must contain. If none are given, the full text is the key phrase."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence family on their own.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Names of public licences, and the opening text of their publishers' recommended notices.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "except in compliance"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "are permitted"),
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "appear in all copies"),
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
