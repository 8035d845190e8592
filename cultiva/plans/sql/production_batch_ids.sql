SELECT unit, batch_id FROM prod_batch
