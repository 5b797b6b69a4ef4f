SELECT *, NULL::TIMESTAMP AS closed_on FROM claim
