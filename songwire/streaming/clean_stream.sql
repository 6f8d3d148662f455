-- However the batches are cut, the stream lands what the batch job computes.
FROM {{clean_messages}}
