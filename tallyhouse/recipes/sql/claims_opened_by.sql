SELECT claim_id, opened_on FROM claim WHERE opened_on < DATE '2019-01-02'
