"""Text preprocessing for language model training: filtering, deduplication, formatting, packing and storage.

Nothing else in wakeline depends on this package. In addition to wakeline's core dependencies, it requires
`tokenizers`, `xxhash` and `zstandard`.

Unless an operator documents otherwise, null text is treated as empty, duplicate rows are processed
independently, empty input produces empty output, and added columns overwrite existing ones of the same name.
Each text is processed in full, so a task's memory usage is proportional to its longest text.
"""
