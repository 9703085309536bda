-- One row per retrieved passage, metadata flattened.
SELECT run_id, thread_id, turn_index + 1 AS turn_index, graph_version, timestamp_start,
       d.content AS doc_content, d.score AS doc_score,
       d.metadata.id AS doc_metadata_id, d.metadata.section_title AS doc_metadata_section_title,
       d.metadata.parent_section AS doc_metadata_parent_section, d.metadata.source AS doc_metadata_source,
       d.metadata.language AS doc_metadata_language, d.metadata.original_score AS doc_metadata_original_score,
       d.metadata.rerank_score AS doc_metadata_rerank_score, d.metadata.score_by_source AS doc_metadata_score_by_source,
       d.metadata.index_source AS doc_metadata_index_source, d.metadata.namespace AS doc_metadata_namespace
FROM (SELECT run_id, thread_id, turn_index, graph_version, timestamp_start, UNNEST(retrieved_docs) AS d FROM turn_log)
