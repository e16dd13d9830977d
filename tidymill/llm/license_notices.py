"""Reference text used to train the licence classifier and confirm its predictions."""

# Common names of public licences, by family.
LICENSE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "BSD-style license",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "CC-BY": [
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
    ]
    + ["CC BY 4.0", "CC BY 3.0"],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ]
    + [
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
    ],
    "CC-BY-SA": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ]
    + ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "GPL": [
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ]
    + ["GPLv2", "GPLv3"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ]
    + ["LGPL-3.0"],
    "MIT": ["MIT License", "MIT Licence", "MIT-style license", "Expat License"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"],
    "public-domain": [
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0 1.0",
        "Creative Commons Zero",
        "Unlicense",
    ],
}

# Excerpts from licence texts and their standard headers.
LICENSE_CLAUSES = {
    "Apache": [
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software.",
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "dedicated to the public domain",
    ],
}

# Templates for generating training examples from licence names and clauses.
NAME_TEMPLATES = [
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "You should have received a copy of the {} along with this program.",
    "Copyright (c) the authors. All rights reserved. Published under the {}.",
]
CLAUSE_TEMPLATES = [
    "{}",
    "Copyright (c) the authors. {}",
    "Copyright the publisher. {}",
    "Notice: {}",
    "{} See the file for details.",
    "{} Additional terms may apply.",
    "This text is part of the project. {}",
    "Terms of use. {}",
]

# Negative examples: fictitious licences and ordinary sentences that share licence vocabulary.
UNKNOWN_LICENSE_NAMES = [
    "Harbour Community License",
    "Example Public License, Version 2.0",
    "same terms",
    "agreement",
]
HARD_NEGATIVES = [
    "They studied at MIT and later taught in Berkeley.",
    "The Apache web server is free software.",
    "Mozilla released version 2.0 of its browser.",
    "The gnu lives on the open plains.",
    "The library is open to the general public.",
    "You need a driving license and a copy of the form.",
    "All seats are reserved, and human rights apply to all.",
    "Creative work belongs in the commons, with attribution.",
    "The domain is public, but the documentation is confidential.",
    "BSD systems include the source code.",
    "Permission was granted free of charge.",
]
