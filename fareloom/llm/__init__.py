"""Text corpus preprocessing for language-model training.

| Module | Purpose |
| --- | --- |
| ``html_extraction`` | Main-content extraction from web pages, using boosted trees over DOM nodes |
| ``warc`` | WARC parsing, including revisits, segmented records and chunked payloads |
| ``language_id`` | Language identification, marginalizing over all subword segmentations |
| ``quality_rules`` | Repetition metrics and per-host boilerplate line removal |
| ``quality_classifier`` | Quality scoring with an additive model with pairwise interactions |
| ``language_model`` | Log probabilities from a hashed maximum-entropy model |
| ``simhash`` | Near-duplicate clustering |
| ``decontamination`` | Benchmark overlap detection |
| ``pseudonyms`` | Keyed, format-preserving pseudonymization of personal data |
| ``packing`` | Packing tokens into fixed-capacity sequences |

``queries`` applies each of them to a folder of tables. The rest of the library does not depend on this package.
"""
