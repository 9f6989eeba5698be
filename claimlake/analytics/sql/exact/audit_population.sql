SELECT claim_type, claim_year, desynpuf_id, clm_id, payment AS payment_amount FROM claims
