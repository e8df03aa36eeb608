"""Default phrases and templates for the license scanner, with their license labels."""

# License names mapped to labels. Each is matched as an exact sequence of words anywhere in the text.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Short identifiers and distinctive sentences from each license's published text and standard notice.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ],
    "bsd": [
        "SPDX-License-Identifier: BSD",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal", "SPDX-License-Identifier: CC0"],
    "gpl": [
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License""",
    ],
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted"""
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    ],
    "mpl": [
        "subject to the terms of the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ],
    "proprietary": ["All rights reserved"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
