"""Built-in templates for common licence notices, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit

# Names used for each licence in notices.
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "EPL-2.0": ("the Eclipse Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPL v3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
}
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce it in the documentation or other materials of"
    " the distribution."
)
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of {},"
    " as published by the Free Software Foundation, or (at your option) any later version."
    " It is distributed in the hope that it will be useful, but without any warranty."
)
# Licence grant clauses commonly quoted in file headers.
GRANTS = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction,"
        " including the rights to use, copy, modify, merge, publish, distribute, sublicense or"
        " sell.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that this notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License. You may obtain a copy of the License. See the"
        " License for the specific language governing permissions and limitations.",
    ),
    ("BSD-2-Clause", _BSD),
    (
        "BSD-3-Clause",
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be"
        " used to endorse or promote products without specific prior written permission.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``(license, text)`` rows. A licence may have several."""
    rows = list(GRANTS)
    for spdx_id, names in LICENSE_NAMES.items():
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        rows += [
            (spdx_id, template.format(name))
            for name in names
            for template in NOTICE_TEMPLATES
        ]
        if "GPL" in spdx_id:
            rows.append((spdx_id, _GNU.format(names[0])))
    spdx_ids, texts = (lit(list(column)) for column in zip(*rows, strict=True))
    pairs = inline(arrays_zip(spdx_ids, texts)).alias("license", "text")
    return spark.range(1, numPartitions=1).select(pairs)
