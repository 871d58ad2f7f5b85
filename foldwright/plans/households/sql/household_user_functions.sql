SELECT id, idhogar, if(v2a1 > 0, ln(v2a1), 0) AS log_rent,
    (techozinc + techoentrepiso + techocane + techootro = 0)::INT AS no_roof,
    max(age) OVER (PARTITION BY idhogar) - min(age) OVER (PARTITION BY idhogar) AS age_range
FROM members_train
