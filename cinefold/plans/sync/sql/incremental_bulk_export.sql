-- uses: bulk_export, due_documents
SELECT * FROM bulk_export SEMI JOIN due_documents USING (index_name, doc_id)
