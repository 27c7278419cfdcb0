SELECT sk, car_sk FROM {{jobs/keyed_new_versions}}
